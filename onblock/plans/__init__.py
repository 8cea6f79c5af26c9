"""Batch jobs that read stored tables, apply operators and write tables. All are safe to rerun."""
