"""Read-only reports.

Each report is a function of ``(spark, source, **parameters)`` that returns a DataFrame. ``source``
is anything that ``open_tables`` accepts. Optional filters are skipped when set to None.
"""
