"""The warehouse reports, each a function of (spark, folder) -> DataFrame.

``folder`` holds one Parquet table per name (``users.parquet``, ...).
Each module also has a DataFrame-level function per report, for use on
tables read in any other way, and reference SQL where the report's result
can be stated as one plain SQL query (used by the tests).
"""
