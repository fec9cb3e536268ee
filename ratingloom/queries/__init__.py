"""Named queries: functions that take a SparkSession and a directory of input tables, and return a DataFrame.

Queries that persist data accept an optional ``workdir``. If it is omitted, they write to a temporary
directory that lasts until the application ends.
"""
