import os
import tempfile

import pytest
from pyspark.sql import functions as F
from labelspark.operators import ingest as ops
from labelspark.operators.records import work_list_from_staging
from labelspark.plans import ingest
from labelspark.plans.reports import PENDING_SPECIMENS_SQL
from labelspark.sources.tables import read_table, table_path
from labelspark.sources.word_store import LEDGER, WordStore
from tests.oracle import duck


def _store(spark, root):
    return WordStore(spark, table_path(root, "hocr_results"), tempfile.mkdtemp(prefix="store-"))


def test_restart_equals_uninterrupted(spark, sf0001):
    once = sorted(tuple(r) for r in ingest.ocr_ingest_batch(spark, sf0001).collect())
    restarted = sorted(tuple(r) for r in ingest.ocr_ingest_restart(spark, sf0001).collect())
    assert once == restarted


def test_stopped_and_resumed_store_equals_an_uninterrupted_one(spark, sf0001):
    work, docs = ingest.work_list(spark, sf0001), read_table(spark, sf0001, "hocr_docs")
    whole, resumed = _store(spark, sf0001), _store(spark, sf0001)
    ops.ingest(work, docs, whole, n_batches=1)

    def stop(batch):
        if batch == 1:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        ops.ingest(work, docs, resumed, n_batches=3, before_commit=stop)
    ops.ingest(work, docs, resumed, n_batches=2)
    assert resumed.words().select("id").distinct().count() == resumed.words().count()
    a, b = whole.words().drop("id"), resumed.words().drop("id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_uncommitted_batch_is_invisible(spark, sf0001):
    store = _store(spark, sf0001)
    work = work_list_from_staging(read_table(spark, sf0001, "occurrence_staging"),
                                  read_table(spark, sf0001, "image_staging"))
    docs = read_table(spark, sf0001, "hocr_docs")
    before = store.words().count()

    def stop(batch):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        ops.ingest(work, docs, store, n_batches=1, before_commit=stop)
    assert store.words().count() == before
    assert store.ledger().count() == 0
    assert os.path.isdir(os.path.join(store.folder, "batches"))


def test_fetch_keeps_per_row_errors(spark, tmp_path):
    good = tmp_path / "a.jpg"
    good.write_bytes(b"\xff\xd8data")
    links = spark.createDataFrame([(f"file://{good}",), ("file:///nonexistent/b.jpg",), (None,),
                                   ("file:///held/c.jpg",)], "url string")
    held = spark.createDataFrame([("c.jpg",)], "filename string")
    got = {r.filename: (r.content, r.error is None) for r in ops.fetch_images(links, held).collect()}
    assert got["a.jpg"] == (bytearray(b"\xff\xd8data"), True)
    assert got["b.jpg"][0] is None and not got["b.jpg"][1]
    assert "c.jpg" not in got


def test_run_ocr_with_stub_engine(spark):
    files = spark.createDataFrame([("file:/i/a.png", b"abc"), ("file:/i/b.png", b"")],
                                  "path string, content binary")

    def engine(image):
        if not image:
            raise ValueError("empty image")
        return f"<html>{len(image)}</html>"

    got = {r.path: (r.hocr, r.error) for r in ops.run_ocr(files, engine).collect()}
    assert got["file:/i/a.png"] == ("<html>3</html>", None)
    assert got["file:/i/b.png"][0] is None and "empty image" in got["file:/i/b.png"][1]


def test_ids_go_on_after_a_batch_of_blank_pages(spark, sf0001):
    store = _store(spark, sf0001)
    words = spark.read.parquet(store.base)
    ledger = spark.createDataFrame([], LEDGER)
    first = store.next_id()
    row = words.limit(1)
    store.write_batch(0, row.withColumn("id", F.lit(first).cast("long")), ledger)
    store.write_batch(1, row.limit(0), ledger)
    assert store.next_id() == first + 1


def test_work_list_pairs_every_record_with_every_link(spark, sf0001):
    expected = duck(sf0001).execute("""
        SELECT count(*) FROM occurrence_staging JOIN image_staging USING (id_biodiversity_work)
        WHERE processingstatus IS DISTINCT FROM 'unprocessed'""").fetchall()
    assert [(ingest.build_ocr_work_list(spark, sf0001).count(),)] == expected


def test_fetch_reads_file_links(spark, tmp_path):
    (tmp_path / "a.jpg").write_bytes(b"image")
    links = spark.createDataFrame([(f"file://{tmp_path}/{n}.jpg",) for n in "abc"], "url string")
    held = spark.createDataFrame([("c.jpg",)], "filename string")
    found = {r["filename"]: (r["content"], r["error"] is None) for r in ops.fetch_images(links, held).collect()}
    assert found == {"a.jpg": (b"image", True), "b.jpg": (None, False)}
