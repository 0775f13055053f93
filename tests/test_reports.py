import pytest
from pyspark.sql import functions as F

from labelspark.operators.reports import dedupe_words
from labelspark.plans import reports as rp
from labelspark.sources.tables import read_table
from tests.oracle import assert_same, duck

QUERIES = [
    ("staging_duplicate_report", rp.staging_duplicate_report, rp.STAGING_DUPLICATE_REPORT_SQL),
    ("orphan_image_links", rp.orphan_image_links, rp.ORPHAN_IMAGE_LINKS_SQL),
    ("catalog_number_conflicts", rp.catalog_number_conflicts, rp.CATALOG_NUMBER_CONFLICTS_SQL),
    ("field_variant_disagreement", rp.field_variant_disagreement,
     rp.FIELD_VARIANT_DISAGREEMENT_SQL),
    ("processing_status_backlog", rp.processing_status_backlog,
     rp.PROCESSING_STATUS_BACKLOG_SQL),
    ("words_without_record", rp.words_without_record, rp.WORDS_WITHOUT_RECORD_SQL),
    ("collector_frequency_top", rp.collector_frequency_top, rp.COLLECTOR_FREQUENCY_TOP_SQL),
    ("frequent_word_texts", rp.frequent_word_texts, rp.FREQUENT_WORD_TEXTS_SQL),
    ("processing_ledger", rp.processing_ledger, rp.PROCESSING_LEDGER_SQL),
    ("dedupe_word_rows", rp.dedupe_word_rows, rp.DEDUPE_WORD_ROWS_SQL),
    ("raw_label_strings", rp.raw_label_strings, rp.RAW_LABEL_STRINGS_SQL),
    ("pending_specimens", rp.pending_specimens, rp.PENDING_SPECIMENS_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_dedupe_words_adds_tasks_with_the_rows(spark, odd):
    words = read_table(spark, odd, "hocr_results")
    kept = dedupe_words(words, rows_per_task=20)
    assert kept.rdd.getNumPartitions() >= words.count() / 20
    assert_same(kept.select("id", "occid", "filename", "word_id", "text"), duck(odd), rp.DEDUPE_WORD_ROWS_SQL)


def test_dedupe_words_takes_both_zeros_as_equal(spark):
    rows = [(i, 2, f"sheet{i % 50}", 0.0 if i < 50 else -0.0) for i in range(100)]
    words = spark.createDataFrame(rows, "id long, processed int, filename string, word_x0 double")
    assert sorted(r.id for r in dedupe_words(words, ["filename", "word_x0"], rows_per_task=5).collect()) == list(range(50))


def test_register_images(spark, odd):
    con = duck(odd)
    images = rp.register_images(spark, odd)
    n_links = con.execute("SELECT count(*) FROM image_staging").fetchone()[0]
    assert images.count() == n_links
    assert images.select("imgid").distinct().count() == n_links
    assert images.filter(F.col("imgid").isNull() | F.col("url").isNotNull()).count() == 0
    want = "SELECT CAST(id_biodiversity_work AS VARCHAR) AS occid, " \
           "min(source_bkp) OVER (PARTITION BY id_biodiversity_work) AS originalurl FROM image_staging"
    assert_same(images.select("occid", "originalurl"), con, want)
    again = rp.register_images(spark, odd)
    assert sorted(r.imgid for r in again.collect()) == sorted(r.imgid for r in images.collect())


def _exact(con, sql, col):
    return con.execute(sql).fetchall()


def test_approx_word_vocabulary(spark, odd):
    con = duck(odd)
    texts, occ = con.execute("SELECT count(DISTINCT text), count(DISTINCT occid) "
                             "FROM hocr_results WHERE processed = 2").fetchone()
    row = rp.approx_word_vocabulary(spark, odd).collect()[0]
    assert abs(row.n_texts - texts) <= 0.03 * texts
    assert abs(row.n_specimens - occ) <= 0.03 * occ


def test_approx_collectors_per_country(spark, odd):
    con = duck(odd)
    want = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT country_wk, count(*), count(DISTINCT recordedby_wk) FROM occurrence_staging "
        "GROUP BY 1").fetchall()}
    got = {r.country_wk: (r.n_rows, r.n_collectors)
           for r in rp.approx_collectors_per_country(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - c) <= 0.05 * c


def test_approx_box_height_quantiles(spark, odd):
    con = duck(odd)
    got = {r.level: r for r in rp.approx_box_height_quantiles(spark, odd).collect()}
    assert set(got) == {"area", "line", "word"}
    for lvl in got:
        hs = sorted(h for (h,) in con.execute(
            f"SELECT {lvl}_y1 - {lvl}_y0 FROM hocr_results WHERE processed = 2 "
            f"AND {lvl}_y1 IS NOT NULL AND {lvl}_y0 IS NOT NULL").fetchall())
        n = len(hs)
        assert got[lvl].n == n
        for q, v in ((0.1, got[lvl].p10), (0.5, got[lvl].p50), (0.9, got[lvl].p90)):
            lo = sum(1 for h in hs if h < v)
            hi = sum(1 for h in hs if h <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
