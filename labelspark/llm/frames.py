"""Small helpers shared by the operators: column names and written stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelspark.session import ship_package
from labelspark.sources.stages import StageWriter


def start(spark: SparkSession, job: str) -> StageWriter:
    """A stage writer for one run; also makes the package importable on the executors."""
    ship_package(spark)
    return StageWriter(spark, job)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names built on ``names`` that clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found
