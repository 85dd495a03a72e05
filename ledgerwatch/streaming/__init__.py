"""Continuous versions of the scoring and daily overview jobs."""
