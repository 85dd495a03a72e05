"""Typed table schemas, raw-table readers and file sinks."""
