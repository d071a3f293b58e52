"""End-to-end jobs and named queries; every query takes ``(spark, data_dir)``."""
