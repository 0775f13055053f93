"""End-to-end jobs over a folder of tables.

Each public job is a function ``(spark, root) -> DataFrame`` where ``root``
is the folder that holds ``<table>.parquet`` files.
"""
