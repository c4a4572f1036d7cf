"""Batch jobs and reports, composed of operators and sources."""
