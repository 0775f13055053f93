"""Report jobs over the staging export and the word store, plus image registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelspark.operators import records, reports
from labelspark.sources.stages import StageWriter
from labelspark.sources.tables import RECORD_FIELDS, read_table, variant_columns
from labelspark.plans.weak_labels import WORK_LIST_SQL


def _t(spark, root, name):
    return read_table(spark, root, name)


def staging_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Specimen ids loaded more than once, and how many distinct versions each has."""
    return reports.staging_duplicates(_t(spark, root, "occurrence_staging"))


def orphan_image_links(spark: SparkSession, root: str) -> DataFrame:
    """Image links whose specimen id has no staging record."""
    return reports.orphan_links(_t(spark, root, "image_staging"),
                                _t(spark, root, "occurrence_staging"))


def catalog_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue numbers carried by more than one specimen id."""
    return reports.catalog_number_conflicts(_t(spark, root, "occurrence_staging"))


def field_variant_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Per record field, rows whose current value disagrees with each variant."""
    return reports.field_variant_disagreement(_t(spark, root, "occurrence_staging"))


def processing_status_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Specimens per processing status: with words, only claimed, or untouched."""
    return reports.status_backlog(_t(spark, root, "occurrence_staging"),
                                  _t(spark, root, "hocr_results"))


def words_without_record(spark: SparkSession, root: str) -> DataFrame:
    """Specimens with stored words but no staging record."""
    return reports.words_without_record(_t(spark, root, "hocr_results"),
                                        _t(spark, root, "occurrence_staging"))


def collector_frequency_top(spark: SparkSession, root: str) -> DataFrame:
    """The 20 collectors with the most specimens."""
    return reports.collector_frequency(_t(spark, root, "occurrence_staging"), 20)


def frequent_word_texts(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent recognised word texts."""
    return reports.frequent_texts(_t(spark, root, "hocr_results"), 50)


def processing_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each specimen's OCR state derived from the word store."""
    return reports.specimen_states(_t(spark, root, "hocr_results")).select(
        "occid", "state", "n_words", "n_files", "n_claims")


def dedupe_word_rows(spark: SparkSession, root: str) -> DataFrame:
    """Word store without copies from repeated loads; the compacted store is written."""
    compact = StageWriter(spark, "dedupe-words").write(
        reports.dedupe_words(_t(spark, root, "hocr_results")), "hocr_results")
    return compact.select("id", "occid", "filename", "word_id", "text")


def raw_label_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's raw label text, written to the raw-label table."""
    return StageWriter(spark, "raw-labels").write(
        reports.raw_label_strings(_t(spark, root, "hocr_results")), "raw_labels")


def register_images(spark: SparkSession, root: str) -> DataFrame:
    """One image per staging link with a generated key; writes the image and raw-label tables."""
    stages = StageWriter(spark, "register-images")
    images = stages.write(records.register_images(_t(spark, root, "image_staging")), "images")
    stages.write(records.seed_raw_labels(images), "raw_labels")
    return images


def pending_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Work-list specimens with no row in the word store."""
    work = records.work_list_from_staging(_t(spark, root, "occurrence_staging"),
                                          _t(spark, root, "image_staging"))
    return reports.pending(work, _t(spark, root, "hocr_results"))


def approx_word_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Cheap estimates of distinct word texts and specimens with words."""
    return reports.approx_vocabulary(_t(spark, root, "hocr_results"))


def approx_collectors_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct collectors per country."""
    return reports.approx_collectors_per_country(_t(spark, root, "occurrence_staging"))


def approx_box_height_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated box-height percentiles per layout level."""
    return reports.approx_box_heights(_t(spark, root, "hocr_results"))


# Reference SQL (DuckDB dialect) over views named after the tables.

STAGING_DUPLICATE_REPORT_SQL = """
SELECT id_biodiversity_work, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS n FROM occurrence_staging GROUP BY ALL) v
GROUP BY id_biodiversity_work HAVING sum(n) > 1"""

ORPHAN_IMAGE_LINKS_SQL = """
SELECT id_biodiversity_work, count(*) AS n_links, count(DISTINCT source_bkp) AS n_urls
FROM image_staging i
WHERE NOT EXISTS (SELECT 1 FROM occurrence_staging o
                  WHERE o.id_biodiversity_work = i.id_biodiversity_work)
GROUP BY id_biodiversity_work"""

CATALOG_NUMBER_CONFLICTS_SQL = """
SELECT specimen_id_wk, count(DISTINCT id_biodiversity_work) AS n_ids,
       list_sort(list(DISTINCT id_biodiversity_work)) AS ids
FROM occurrence_staging WHERE specimen_id_wk IS NOT NULL
GROUP BY specimen_id_wk HAVING count(DISTINCT id_biodiversity_work) >= 2"""

FIELD_VARIANT_DISAGREEMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({cur}) AS n_current, "
    f"count(*) FILTER (WHERE {cur} <> {orig}) AS n_original_differs, "
    f"count(*) FILTER (WHERE {cur} <> {bkp}) AS n_backup_differs, "
    f"count(*) FILTER (WHERE {cur} <> {pda}) AS n_pda_differs FROM occurrence_staging"
    for f in RECORD_FIELDS for cur, orig, bkp, pda in [variant_columns(f)])

PROCESSING_STATUS_BACKLOG_SQL = """
WITH s AS (SELECT DISTINCT processingstatus, CAST(id_biodiversity_work AS VARCHAR) AS occid
           FROM occurrence_staging),
h AS (SELECT occid, count(*) FILTER (WHERE processed = 2) AS w,
             count(*) FILTER (WHERE processed = 1) AS c FROM hocr_results GROUP BY occid)
SELECT processingstatus, count(*) AS n_specimens,
       count(*) FILTER (WHERE h.w > 0) AS n_with_words,
       count(*) FILTER (WHERE h.w = 0 AND h.c > 0) AS n_claimed_only,
       count(*) FILTER (WHERE h.occid IS NULL) AS n_untouched
FROM s LEFT JOIN h ON s.occid = h.occid GROUP BY processingstatus"""

WORDS_WITHOUT_RECORD_SQL = """
SELECT occid, count(*) AS n_words, count(DISTINCT filename) AS n_files
FROM hocr_results h WHERE processed = 2 AND NOT EXISTS (
  SELECT 1 FROM occurrence_staging o WHERE CAST(o.id_biodiversity_work AS VARCHAR) = h.occid)
GROUP BY occid"""

COLLECTOR_FREQUENCY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_specimens DESC, recordedby) AS INTEGER) AS rank,
       recordedby, n_specimens
FROM (SELECT recordedby_wk AS recordedby, count(DISTINCT id_biodiversity_work) AS n_specimens
      FROM occurrence_staging WHERE recordedby_wk IS NOT NULL GROUP BY 1)
ORDER BY n_specimens DESC, recordedby LIMIT 20"""

FREQUENT_WORD_TEXTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, text) AS INTEGER) AS rank,
       text, n_rows, n_specimens
FROM (SELECT text, count(*) AS n_rows, count(DISTINCT occid) AS n_specimens
      FROM hocr_results WHERE processed = 2 AND text IS NOT NULL GROUP BY text)
ORDER BY n_rows DESC, text LIMIT 50"""

PROCESSING_LEDGER_SQL = """
SELECT occid,
       CASE WHEN count(*) FILTER (WHERE processed = 2) > 0 THEN 'done' ELSE 'claimed' END AS state,
       count(*) FILTER (WHERE processed = 2) AS n_words,
       count(DISTINCT CASE WHEN processed = 2 THEN filename END) AS n_files,
       count(*) FILTER (WHERE processed = 1) AS n_claims
FROM hocr_results GROUP BY occid"""

DEDUPE_WORD_ROWS_SQL = """
SELECT id, occid, filename, word_id, text FROM (
  SELECT *, row_number() OVER (
    PARTITION BY occid, catalognumber, filename, area_id, line_id, word_id, text,
                 area_x0, area_y0, area_x1, area_y1, line_x0, line_y0, line_x1, line_y1,
                 word_x0, word_y0, word_x1, word_y1 ORDER BY id) AS rn
  FROM hocr_results WHERE processed = 2) WHERE rn = 1"""

RAW_LABEL_STRINGS_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT occid, filename, word_id, id, text,
           row_number() OVER (PARTITION BY occid, filename, word_id ORDER BY id) AS rn
    FROM hocr_results WHERE processed = 2 AND text IS NOT NULL) WHERE rn = 1)
SELECT occid, filename,
       string_agg(text, ' ' ORDER BY TRY_CAST(split_part(word_id, '_', -1) AS INTEGER)
                  NULLS FIRST, id) AS rawstr,
       CAST(count(*) AS INTEGER) AS n_words
FROM kept GROUP BY occid, filename"""

PENDING_SPECIMENS_SQL = f"""WITH {WORK_LIST_SQL}
SELECT occid, min(catalognumber) AS catalognumber, min(url) AS url
FROM work w WHERE NOT EXISTS (SELECT 1 FROM hocr_results h WHERE h.occid = w.occid)
GROUP BY occid"""
