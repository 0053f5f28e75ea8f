"""The jobs. Each public job takes ``(spark, data_dir)`` plus keyword settings and returns a DataFrame."""
