"""Ready-made jobs over a folder of stored tables.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a lazy
DataFrame. Beside each job sits its reference SQL (a DuckDB statement over the
same tables, registered as views under their names) that the tests compare
the job against.
"""
