"""Queries over a folder of store tables; each takes ``(spark, base_dir)``."""
