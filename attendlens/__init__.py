"""attendlens: attendance and schedule analytics over a letter-disposition sheet, on Spark.

The sheet logs incoming letters, the meetings they announce, who each letter was assigned to
(a disposition) and whether that person attended.  Every report here is a plain DataFrame
plan: scans, filters, aggregates, windows and joins that Catalyst optimises and a cluster
runs, so the same code serves a spreadsheet export and a table of billions of rows.
"""

__all__ = ["schema"]
