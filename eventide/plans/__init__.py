"""Complete jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet data
set per table (``user_behavior.parquet``, ``access_log.parquet``, ...).
"""
