"""PySpark reports, batch jobs and streaming jobs for a real estate agency."""

__version__ = "0.1.0"
