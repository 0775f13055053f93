"""OCR ingest jobs against a word store kept under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.operators import hocr
from labelspark.operators import ingest as ops
from labelspark.operators.images import attach_sizes, file_name, image_sizes
from labelspark.operators.layout import SCALED
from labelspark.operators.records import work_list_from_staging
from labelspark.operators.reports import pending
from labelspark.plans.weak_labels import WeakLabelJob
from labelspark.session import run_dir
from labelspark.sources.files import read_hocr, read_images
from labelspark.sources.stages import StageWriter
from labelspark.sources.tables import CLASSIFIER_FIELDS, read_table, table_path
from labelspark.sources.word_store import WordStore, path_exists


WORK_LIST_COLUMNS = (
    "occid", "catalognumber", "processingstatus", "url", "rawstr", "family_wk", "recordedby_wk",
    "verbatimeventdate_wk", "recordnumber_wk", "country_wk", "stateprovince_wk", "county_wk",
    "verbatimlatitude_wk", "verbatimlongitude_wk", "lifestage_wk", *CLASSIFIER_FIELDS)


class SimulatedStop(RuntimeError):
    """Raised to stop an ingest run between writing a batch and committing it."""


def new_store(spark: SparkSession, root: str, job: str) -> WordStore:
    """A word store over ``root``'s word table, appending under a new run folder."""
    return WordStore(spark, table_path(root, "hocr_results"), run_dir(spark, job))


def work_list(spark: SparkSession, root: str) -> DataFrame:
    """The OCR work list built from the staging tables under ``root``."""
    return work_list_from_staging(read_table(spark, root, "occurrence_staging"),
                                  read_table(spark, root, "image_staging"))


def build_ocr_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible record paired with every image link of its specimen, as a written table."""
    return StageWriter(spark, "ocr-work-list").write(work_list(spark, root).select(*WORK_LIST_COLUMNS), "work_list")


def ocr_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every pending specimen's OCR document; returns the status ledger."""
    store = new_store(spark, root, "ocr-ingest")
    return ops.ingest(work_list(spark, root), read_table(spark, root, "hocr_docs"), store)


def ocr_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Ingest stopped after its first committed batch and started again; returns the ledger."""
    store = new_store(spark, root, "ocr-ingest-restart")
    work, docs = work_list(spark, root), read_table(spark, root, "hocr_docs")

    def stop_at_second(batch: int) -> None:
        if batch == 1:
            raise SimulatedStop("stopped before committing batch 1")

    try:
        ops.ingest(work, docs, store, n_batches=4, before_commit=stop_at_second)
    except SimulatedStop:
        pass
    return ops.ingest(work, docs, store, n_batches=4)


def fetch_missing_images(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Download the image of each specimen without OCR unless it is held; one row per specimen with length or error.

    Downloads are kept by file name in the folder ``store`` (by default a new one); a rerun with the
    same folder skips what is there.
    """
    stages = StageWriter(spark, "fetch-images")
    store = store or stages.path("images")
    held = read_table(spark, root, "image_files").select(file_name(F.col("path")).alias("filename"))
    if path_exists(spark, store):
        held = held.union(spark.read.parquet(store).select("filename"))
    held = stages.write(held.distinct(), "held")
    wanted = (pending(work_list(spark, root), read_table(spark, root, "hocr_results"))
              .select("occid", "url", file_name(F.col("url")).alias("filename")))
    named = wanted.filter(F.col("url").isNotNull()).join(held, "filename", "left_anti")
    wanted = stages.write(named.unionByName(wanted.filter(F.col("url").isNull())), "wanted")
    fetched = stages.write(ops.fetch_images(wanted.select("url"), held), "fetched")
    fetched.filter(F.col("error").isNull()).select("filename", "url", "content").write.mode("append").parquet(store)
    results = fetched.select("url", F.octet_length("content").cast("long").alias("length"), "error")
    return (wanted.filter(F.col("url").isNotNull()).join(results, "url")
            .unionByName(wanted.filter(F.col("url").isNull()).withColumn("error", F.lit("no link to an image")),
                         allowMissingColumns=True)
            .select("occid", "url", "filename", "length", "error"))


def archive_to_training_set(spark: SparkSession, root: str, store: WordStore | None = None,
                            documents: str | None = None, image_folder: str | None = None) -> DataFrame:
    """From OCR documents and sheet images to training words, by way of the word store.

    Documents of pending specimens are appended to ``store`` with their ledger, image sizes are written
    into its words, and the whole store is labelled and scaled.  ``documents`` and ``image_folder`` are
    folders of files; without them, the tables ``hocr_docs`` and ``image_files`` list the files.
    Running it again on the same ``store`` appends nothing and returns the same rows.
    """
    stages = StageWriter(spark, "archive")
    store = store or new_store(spark, root, "archive-store")
    docs = read_hocr(spark, documents).select("path", "modified", "hocr") if documents else read_table(spark, root, "hocr_docs")
    files = read_images(spark, image_folder) if image_folder else read_table(spark, root, "image_files")
    ops.ingest(work_list(spark, root), docs, store)
    stages.write(hocr.quarantine_of(hocr.parse_documents(docs, hocr.parse_partitions(docs))), "quarantine")
    sizes = stages.write(image_sizes(files, stages=stages), "image_sizes")
    stages.write(sizes.filter("unreadable").select("path"), "unreadable_images")
    words = stages.write(attach_sizes(store.words(), sizes), "hocr_results")
    training = WeakLabelJob(spark, root, stages, words=words).training
    return (training.join(words.select("id", "filename", "word_id"), "id")
            .select("occid", "filename", "word_id", "text", "text_len", "label", *SCALED))


def run_ocr_engine(spark: SparkSession, root: str) -> DataFrame:
    """Run the OCR engine over every held image file; one document or error per file."""
    return ops.run_ocr(read_table(spark, root, "image_files"))
