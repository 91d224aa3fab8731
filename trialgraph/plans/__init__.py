"""Jobs over a registry folder: each takes (spark, folder) and returns a DataFrame.

Where a job's rows can be stated in SQL, the SQL sits beside it as a
constant named after what it computes; the tests run it in DuckDB over the
same tables and compare.
"""
