"""Batch jobs with configurable input and output locations. All are safe to rerun."""
