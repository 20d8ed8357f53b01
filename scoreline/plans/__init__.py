"""Named queries: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the project's Parquet tables (``<name>.parquet``).  Where a
query's result can be stated in plain SQL, the SQL sits beside it as a
top-level constant; the tests run it in DuckDB over the same tables and
compare.
"""
