"""Batch jobs that take their input and output paths as arguments."""
