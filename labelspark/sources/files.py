"""Scans of folders of image files and hOCR files, with all folders inside them.

Both scans skip empty files and names starting with ``_`` or ``.`` (Spark's
file listing does), so find missing outputs by anti-joining the expected
names against a scan, not by looking for error rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_images(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Image files as rows: ``(path, filename, modified, length, content)``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(folder)
    return df.select("path", F.substring_index("path", "/", -1).alias("filename"),
                     F.col("modificationTime").alias("modified"), "length", "content")


def read_hocr(spark: SparkSession, folder: str, pattern: str = "*.hocr") -> DataFrame:
    """hOCR files, one document per row: ``(path, stem, modified, hocr)``."""
    df = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
          .text(folder, wholetext=True)
          .select(F.col("_metadata.file_path").alias("path"),
                  F.col("_metadata.file_modification_time").alias("modified"),
                  F.col("value").alias("hocr")))
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    return df.select("path", stem.alias("stem"), "modified", "hocr")
