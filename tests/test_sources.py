
from labelspark.functions.geometry import with_bbox
from labelspark.operators import records
from labelspark.sources.files import read_hocr, read_images
from labelspark.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_read_images_and_hocr(spark, tmp_path):
    (tmp_path / "img").mkdir()
    (tmp_path / "img" / "A1_lg.jpg").write_bytes(b"\xff\xd8abc")
    (tmp_path / "img" / "_skip.jpg").write_bytes(b"x")
    (tmp_path / "hocr").mkdir()
    (tmp_path / "hocr" / "A1_lg.v1.hocr").write_text("<html>\nline two\n</html>", encoding="utf-8")
    imgs = read_images(spark, str(tmp_path / "img")).collect()
    assert [(r.filename, bytes(r.content), r.length) for r in imgs] == [("A1_lg.jpg", b"\xff\xd8abc", 5)]
    docs = read_hocr(spark, str(tmp_path / "hocr")).collect()
    assert [(r.stem, r.hocr) for r in docs] == [("A1_lg", "<html>\nline two\n</html>")]


def test_bbox_columns(spark):
    df = spark.createDataFrame([("bbox 1 2 3 4; x_wconf 9",), ("x_wconf 9; bbox 10 20 30 40",),
                                ("bbox 1 2 3",), (None,)], "title string")
    got = [tuple(r)[1:] for r in with_bbox(df, "title").collect()]
    assert got == [(1.0, 2.0, 3.0, 4.0), (10.0, 20.0, 30.0, 40.0), (None,) * 4, (None,) * 4]


def test_work_list_by_joins_equals_aggregated_links(spark, odd):
    staging = read_table(spark, odd, "occurrence_staging")
    links = read_table(spark, odd, "image_staging")
    images = records.register_images(links)
    joined = records.build_work_list(images, records.seed_raw_labels(images),
                                     records.load_occurrences(staging))
    direct = records.work_list_from_staging(staging, links)
    cols = ["occid", "catalognumber", "url", "rawstr", "family_wk", "recordedby_wk", "rcby_rf"]
    assert rows_of_spark(joined, cols) == rows_of_spark(direct, cols)


def test_backfill_urls_keeps_unmatched(spark):
    images = spark.createDataFrame([(1, "7", "old", None), (2, "8", "keep", None)],
                                   "imgid long, occid string, originalurl string, url string")
    staging = spark.createDataFrame([(7, "b"), (7, "a"), (9, "z")],
                                    "id_biodiversity_work long, source_bkp string")
    got = {r.imgid: r.originalurl for r in records.backfill_urls(images, staging).collect()}
    assert got == {1: "a", 2: "keep"}
