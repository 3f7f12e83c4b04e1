"""Batch jobs with caller-supplied input and output paths."""
