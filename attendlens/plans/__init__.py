"""Named jobs: each reads the tables under ``tables_dir`` and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with documented defaults, so a
scheduler can run any of them by name.
"""
