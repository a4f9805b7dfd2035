"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``callplan.sources.tables``. A query that publishes
tables also takes an ``output`` folder, which defaults to a new one in the shared checkpoint folder.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant provides an independent reference
implementation in DuckDB's dialect. The tests compare each query's result with its reference.
"""
