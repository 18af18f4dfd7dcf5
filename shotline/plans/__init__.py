"""The named jobs. Each public function takes ``(spark, tables)``, where
``tables`` is the folder holding the landed tables as ``<name>.parquet``, and
returns a DataFrame. SQL constants beside a job state the same result for
DuckDB over the same tables and are used by the tests."""
