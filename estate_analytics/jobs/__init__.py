"""Batch jobs that write tables.

Each job is a function of ``(spark, source, target=..., **parameters)``. It commits its tables
atomically to the ``target`` directory and returns a view of the stored data. A rerun on the same
target resumes where the job left off. Without a target, it writes to a new shared directory.
"""
