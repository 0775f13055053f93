"""The OCR word store: a read-only base table plus committed append batches.

Appends never touch the base table.  Each batch is written to its own
folder (words and claim rows, then its ledger rows) and becomes visible only
when its commit record is written last.  A job killed mid-batch leaves an
uncommitted folder that readers never see and that the next attempt
overwrites.  Commit records also carry the batch's largest id, so new ids
are allocated without scanning the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelspark.sources.tables import HOCR_RESULTS

LEDGER = T.StructType([
    T.StructField("occid", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_words", T.LongType()),
])

COMMIT = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class WordStore:
    """Word rows = ``base`` ∪ committed batches under ``folder``."""

    def __init__(self, spark: SparkSession, base: str, folder: str):
        self.spark = spark
        self.base = base
        self.folder = folder.rstrip("/")

    def _path(self, *parts) -> str:
        return "/".join([self.folder, *parts])

    def commits(self) -> list:
        """Commit records, in batch order (one small row per committed batch)."""
        path = self._path("_commits")
        if not path_exists(self.spark, path):
            return []
        rows = (self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true")
                .json(path).collect())
        return sorted(rows, key=lambda r: r.batch)

    def _batch_dir(self, batch: int, part: str | None = None) -> str:
        folder = self._path("batches", f"b-{batch:06d}")
        return f"{folder}/{part}" if part else folder

    def words(self) -> DataFrame:
        """All visible rows: the base table and every committed batch."""
        base = self.spark.read.schema(HOCR_RESULTS).parquet(self.base)
        batches = [self._batch_dir(c.batch, "words") for c in self.commits()]
        if not batches:
            return base
        return base.unionByName(self.spark.read.schema(HOCR_RESULTS).parquet(*batches))

    def ledger(self) -> DataFrame:
        batches = [self._batch_dir(c.batch, "ledger") for c in self.commits()]
        if not batches:
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(*batches)

    def next_id(self) -> int:
        """First id above every id in the store."""
        committed = [c.max_id for c in self.commits() if c.max_id is not None]
        if committed:
            return max(committed) + 1  # the first batch with words started above the base table
        top = self.spark.read.schema(HOCR_RESULTS).parquet(self.base).agg(F.max("id")).first()[0]
        return (top or 0) + 1

    def next_batch(self) -> int:
        commits = self.commits()
        return commits[-1].batch + 1 if commits else 0

    def write_batch(self, batch: int, words: DataFrame, ledger: DataFrame,
                    before_commit=None) -> None:
        """Write a batch's rows, then its commit record (the commit point)."""
        folder = self._batch_dir(batch)
        words.select(*HOCR_RESULTS.fieldNames()).write.mode("overwrite").parquet(f"{folder}/words")
        ledger.select(*LEDGER.fieldNames()).write.mode("overwrite").parquet(f"{folder}/ledger")
        written = self.spark.read.schema(HOCR_RESULTS).parquet(f"{folder}/words")
        stats = written.agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n")).first()
        if before_commit is not None:
            before_commit(batch)
        record = self.spark.createDataFrame(
            [(batch, stats.max_id, stats.n)], COMMIT).coalesce(1)
        record.write.mode("overwrite").json(self._path("_commits", f"c-{batch:06d}"))

