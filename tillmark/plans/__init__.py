"""Built-in reports and jobs, each a function taking ``(spark, source, ...)``.

``source`` locates the input tables; see :func:`tillmark.sources.tables.read_tables`. Jobs also
take a ``destination``, the table store to write to, which defaults to a new directory under the
cluster's shared directory. Each ``*_sql`` module holds the DuckDB reference queries that the tests
use to verify the corresponding Spark module.
"""
