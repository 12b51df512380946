"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` plus keyword parameters."""
