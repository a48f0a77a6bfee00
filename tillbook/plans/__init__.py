"""Batch jobs that compose operators with sources and sinks, with data quality checks between steps."""
