"""Materialised stages: write a DataFrame once, then read the written copy.

Writing a stage cuts the lineage (a lost executor recomputes from the
written files, not from the raw tables) and lets several later steps share
one computation.  Stages live in a run folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelspark.session import run_dir


class StageWriter:
    """Writes the stages of one job run into one folder."""

    def __init__(self, spark, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the stage ``name`` and return a scan of it."""
        return materialize(df, self.path(name), mode, partition_by)


def materialize(df: DataFrame, path: str, mode: str = "error",
                partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame over the files."""
    df.write.mode(mode).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
