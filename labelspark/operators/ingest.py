"""Resumable OCR ingest: pending specimens → documents → words, claims and ledger.

The recogniser is pluggable.  ``documents_as_recogniser`` stands in for it
with already-produced hOCR files: a specimen's document is the file whose
stem equals the stem of its image file name, earliest ``modified`` first.
``run_ocr`` calls a real engine on image bytes inside Python tasks.
"""

from __future__ import annotations

import math
import shutil
import subprocess
import tempfile
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelspark.operators import hocr
from labelspark.operators.ordering import positions
from labelspark.operators.reports import pending
from labelspark.session import ship_package
from labelspark.sources.stages import StageWriter
from labelspark.sources.tables import BOX_COLUMNS, HOCR_RESULTS
from labelspark.sources.word_store import WordStore

DONE, FAILED = "done", "failed"
FILES_PER_BUCKET = 32


def with_paths(specimens: DataFrame) -> DataFrame:
    """Add ``filename`` (after the URL's last ``/``) and ``stem`` (before its first ``.``)."""
    name = F.substring_index(F.col("url"), "/", -1)
    return specimens.withColumn("filename", name).withColumn(
        "stem", F.substring_index(name, ".", 1))


def earliest_documents(docs: DataFrame) -> DataFrame:
    """One document per stem: earliest ``modified``, then smallest path."""
    return (docs.select(hocr.path_stem(F.col("path")).alias("stem"), "path", "modified")
            .groupBy("stem")
            .agg(F.min_by("path", F.struct("modified", "path")).alias("path")))


def _with_nulls(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with every column of ``like`` it lacks added as NULL."""
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields
               if f.name not in df.columns]
    return df.select("*", *missing)


def with_documents(specimens: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each specimen's document (``path``, ``hocr``), NULL where it has none.

    Specimens without a URL or without a document skip the joins (their keys
    are NULL and would all meet in one partition).
    """
    has_stem = specimens.filter(F.col("stem").isNotNull())
    chosen = has_stem.join(earliest_documents(docs), "stem", "left")
    with_path = chosen.filter(F.col("path").isNotNull())
    texts = (docs.select("path", "hocr")
             .join(with_path.select("path").distinct(), "path", "left_semi").dropDuplicates(["path"]))
    found = with_path.join(texts, "path")
    return (found.unionByName(_with_nulls(chosen.filter(F.col("path").isNull()), found))
            .unionByName(_with_nulls(specimens.filter(F.col("stem").isNull()), found)))


def documents_as_recogniser(specimens: DataFrame) -> DataFrame:
    """Parsed words of each specimen's document (see ``hocr.parse_documents``).

    ``specimens`` comes from ``with_documents``.  Returns its rows without the
    text, joined with the parsed rows: one row per word, one row with
    ``reason`` for a failed document, a row with NULL ``word_pos`` for an
    empty page or a missing document.
    """
    held = specimens.filter(F.col("path").isNotNull())
    cores = max(specimens.sparkSession.sparkContext.defaultParallelism, 1)
    parsed = hocr.parse_documents(held.select("path", "hocr").dropDuplicates(["path"]), cores)
    recognised = held.drop("hocr").join(parsed, "path", "left")
    missing = specimens.filter(F.col("path").isNull()).drop("hocr")
    return recognised.unionByName(_with_nulls(missing, recognised))


def outcomes(recognised: DataFrame) -> DataFrame:
    """Ledger rows: ``done`` with the number of words, or ``failed``."""
    per = (recognised.groupBy("occid", "filename", "url", "path")
           .agg(F.count("word_pos").alias("_n"), F.count("reason").alias("_bad")))
    failed = F.col("url").isNull() | F.col("path").isNull() | (F.col("_bad") > 0)
    return per.select("occid", "filename",
                      F.when(failed, F.lit(FAILED)).otherwise(F.lit(DONE)).alias("status"),
                      F.when(failed, F.lit(None)).otherwise(F.col("_n")).cast("long")
                      .alias("n_words"))


def store_rows(recognised: DataFrame, ledger: DataFrame, first_id: int,
               stages: StageWriter) -> DataFrame:
    """Word rows of done specimens and one claim row per failed specimen, with new ids.

    Each specimen gets a block of ids as long as its row count (its words,
    or 1 for a claim), in occid order: a running sum over the ledger, one row
    per specimen of the batch.  A word's id is
    ``first_id`` + its specimen's block start + its position in the
    document, so a rerun of the same batch allocates the same ids.
    """
    blocks = ledger.select("occid", "status", F.when(F.col("status") == DONE, F.col("n_words"))
                           .otherwise(F.lit(1)).cast("long").alias("_w"))
    starts = positions(blocks, ["occid"], name="_start", stages=stages, weight="_w")
    done = starts.filter(F.col("status") == DONE).select("occid", "_start")
    words = (recognised.join(done, "occid")
             .filter(F.col("word_pos").isNotNull() & F.col("reason").isNull())
             .select((F.lit(first_id) + F.col("_start") + F.col("word_pos")).alias("id"),
                     "occid", "catalognumber", "filename", F.lit(2).alias("processed"),
                     "area_id", "line_id", "word_id", "text", *BOX_COLUMNS))
    claims = (starts.filter(F.col("status") == FAILED)
              .select((F.lit(first_id) + F.col("_start")).alias("id"), "occid",
                      F.lit(None).cast("string").alias("catalognumber"),
                      F.lit(None).cast("string").alias("filename"), F.lit(1).alias("processed")))
    rows = words.unionByName(claims, allowMissingColumns=True)
    return rows.select(
        "id", "occid", "catalognumber", "filename", F.col("processed").cast("int"),
        F.lit(None).cast("int").alias("x"), F.lit(None).cast("int").alias("y"),
        "area_id", "line_id", "word_id", "text", *BOX_COLUMNS).select(*HOCR_RESULTS.fieldNames())


def ingest(work_list: DataFrame, docs: DataFrame, store: WordStore,
           batch_rows: int = 100_000, n_batches: int | None = None,
           before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """Process every pending specimen, one committed batch at a time; return the ledger.

    Pending specimens are paired with their documents once and written in
    hash buckets of about ``batch_rows``.
    Each bucket is recognised, written and committed on its own, so a job
    stopped part-way resumes with the uncommitted buckets only, and a rerun
    with nothing pending appends nothing.
    """
    spark = work_list.sparkSession
    stages = StageWriter(spark, "ingest")
    # A sheet with no words is done yet leaves no word row, so the ledger
    # is consulted too: a specimen with a ledger row is never taken again.
    recorded = store.ledger().select("occid")
    todo = stages.write(
        with_paths(pending(work_list, store.words()).join(recorded, "occid", "left_anti")),
        "pending")
    n = todo.count()
    if n == 0:
        return store.ledger()
    buckets = n_batches or max(1, math.ceil(n / batch_rows))
    bucketed = with_documents(todo, docs).withColumn(
        "bucket", F.pmod(F.xxhash64("occid"), F.lit(buckets)).cast("int"))
    # Few files per bucket, yet no bucket in a single task.
    spread = bucketed.repartition("bucket", F.pmod(F.hash("occid"), F.lit(FILES_PER_BUCKET)))
    paired = stages.write(spread, "documents", partition_by="bucket")
    for b in range(buckets):
        part = paired.filter(F.col("bucket") == b).drop("bucket")
        recognised = stages.write(documents_as_recogniser(part), f"recognised-{b}")
        if recognised.limit(1).count() == 0:
            continue
        ledger = stages.write(outcomes(recognised), f"ledger-{b}")
        rows = store_rows(recognised, ledger, store.next_id(), stages)
        store.write_batch(store.next_batch(), rows, ledger, before_commit)
    return store.ledger()


FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def http_fetch(url: str, timeout: float = 10.0) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read()


def fetch_images(links: DataFrame, held: DataFrame,
                 fetch: Callable[[str], bytes] = http_fetch) -> DataFrame:
    """Download each distinct link whose file name is not already held.

    ``held`` has a ``filename`` column.  Each task fetches its URLs one by
    one and keeps the bytes or the error text per row; a failure never fails
    the job.
    """
    ship_package(links.sparkSession)
    wanted = (links.filter(F.col("url").isNotNull())
              .select("url", F.substring_index(F.col("url"), "/", -1).alias("filename"))
              .distinct()
              .join(held.select("filename").distinct(), "filename", "left_anti")
              .repartition(4 * links.sparkSession.sparkContext.defaultParallelism))

    def run(batches):
        # A few images at a time, so that a task never holds many in memory.
        for pdf in (b.iloc[i:i + 8] for b in batches for i in range(0, len(b), 8)):
            content, errors = [], []
            for u in pdf["url"]:
                try:
                    content.append(fetch(u))
                    errors.append(None)
                except Exception as err:
                    content.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            if len(pdf):
                yield pd.DataFrame({"url": pdf["url"].tolist(), "filename": pdf["filename"].tolist(),
                                    "content": content, "error": errors})

    return wanted.select("url", "filename").mapInPandas(run, FETCHED)


OCR_OUTPUT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("hocr", T.StringType()),
    T.StructField("error", T.StringType()),
])


def tesseract_engine(image: bytes) -> str:
    """Run the ``tesseract`` command on image bytes and return its hOCR output."""
    exe = shutil.which("tesseract")
    if exe is None:
        raise FileNotFoundError("tesseract is not installed on this worker")
    with tempfile.TemporaryDirectory() as tmp:
        src = f"{tmp}/image"
        with open(src, "wb") as fh:
            fh.write(image)
        subprocess.run([exe, src, f"{tmp}/out", "hocr"], check=True, capture_output=True,
                       timeout=600)
        with open(f"{tmp}/out.hocr", encoding="utf-8") as fh:
            return fh.read()


def run_ocr(image_files: DataFrame, engine: Callable[[bytes], str] = tesseract_engine) -> DataFrame:
    """Run ``engine`` over each image file in parallel; keep the document or the error."""
    ship_package(image_files.sparkSession)

    def run(batches):
        for pdf in batches:
            docs, errors = [], []
            for content in pdf["content"]:
                try:
                    docs.append(engine(content))
                    errors.append(None)
                except Exception as err:
                    docs.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            if len(pdf):
                yield pd.DataFrame({"path": pdf["path"], "hocr": docs, "error": errors})

    return image_files.select("path", "content").mapInPandas(run, OCR_OUTPUT)
