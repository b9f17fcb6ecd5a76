"""Ready-to-run jobs of ``(spark, data_dir)`` with the reports' default parameters."""
