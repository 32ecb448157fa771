"""Jobs: each reads the fleet tables from a folder and runs one report.

A job is a function of ``(spark, tables_dir)`` returning a DataFrame; nothing
is computed until an action runs it.
"""
