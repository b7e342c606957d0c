"""Named queries, each a function that takes ``(spark, data_dir)``.

``data_dir`` is a directory of input tables or a lakehouse root, and is treated as read-only.
Queries that run a job write to ``Lakehouse.for_queries`` and return the job's stored output. That
lakehouse is temporary unless ``query.lakehouse`` is set. The ``*_sql`` modules provide equivalent
DuckDB queries to verify the results independently.
"""
