"""Data quality checks and profiling jobs that leave their input tables unchanged."""
