"""Jobs: read the crawl's tables from a folder, compose operators, write results.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, plus keyword parameters with defaults.  Jobs that must persist
results write under a fresh folder below the session's shared checkpoint folder
(or ``out`` when given) and return what they wrote, read back.
"""
