"""End-to-end jobs over a folder of tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` reading the
Parquet tables ``<tables_dir>/<name>.parquet`` it needs.
"""
