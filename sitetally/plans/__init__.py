"""Batch jobs that compose operators and maintain the resulting tables, watermarks and logs."""
