"""Structured Streaming jobs.

Each job streams a table's files from ``source``, updates tables in ``target`` and returns them once
the query terminates. Restarting a job with the same target resumes from its checkpoint.
"""
