"""Named jobs and multi-stage pipelines built from the operators."""
