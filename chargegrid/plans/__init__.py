"""Jobs: each reads the landed tables under a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters, composes the
operators lazily into one plan, and writes the stored tables its step
produces under ``store_dir`` (default: a folder under the SQL warehouse).
"""
