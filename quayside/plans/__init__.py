"""Batch jobs that read a source, apply operators and write to tables or files."""
