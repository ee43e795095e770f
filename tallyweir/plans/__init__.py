"""Predefined pipelines over a directory of Parquet tables; each takes `(spark, data_dir)`."""
