"""Relational databases: parallel range reads and batched writes over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table, or a parenthesised query with an alias, in ``num_partitions`` ranges.

    The range bounds come from a ``min``/``max`` query on ``partition_column``
    so that every range has work; without a column the read is one task.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
             f"FROM {table_or_query}) b", properties=props).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    return spark.read.jdbc(url, table_or_query, column=partition_column,
                           lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                           numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "error",
               batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; by default fail if the table exists."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
