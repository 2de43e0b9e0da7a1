"""End-to-end jobs.  Each query function takes ``(spark, tables_dir)`` where
``tables_dir`` holds the input tables as ``<name>.parquet``."""
