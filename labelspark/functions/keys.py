"""Deterministic keys and hashes that give the same value on every rerun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_INDEX_BITS = 40


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a unique, rerun-stable key for each row of a file scan.

    The key is ``file ordinal << 40 | row index in the file``.  The file
    ordinal ranks the distinct file paths, a table as small as the number of
    files, so it is broadcast; the rows themselves are not moved.  ``df``
    must be a direct Parquet scan so that ``_metadata`` is available.
    """
    keyed = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row", F.col("_metadata.row_index"))
    files = (keyed.select("_file").distinct()
             .withColumn("_file_no", F.row_number().over(Window.orderBy("_file")) - 1))
    return (keyed.join(F.broadcast(files), "_file")
            .withColumn(name, F.shiftleft(F.col("_file_no").cast("long"), ROW_INDEX_BITS)
                        + F.col("_row"))
            .drop("_file", "_row", "_file_no"))


def split_bucket(seed: int, id_col: Column, modulus: int = 10000) -> Column:
    """Integer of the first 8 hex digits of md5('<seed>:<id>'), modulo ``modulus``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(modulus))
