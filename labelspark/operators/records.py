"""Record ingest: specimen records, registered images and the OCR work list.

The staging export holds one row per record load (ids may repeat) and one
row per image link.  From these the jobs derive the specimen table, the
image table with a generated key, one empty raw-label row per image, and
the work list: every eligible record paired with every image of its
specimen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.functions.keys import with_row_key
from labelspark.sources.tables import CLASSIFIER_FIELDS, RECORD_FIELDS, variant_columns

# Status value that keeps a record off the work list (compared exactly).
EXCLUDED_STATUS = "unprocessed"


def occurrence_columns() -> list:
    """Columns of the specimen table, as expressions over the staging export."""
    cols = [F.col("id_biodiversity_work").cast("string").alias("occid"),
            F.col("specimen_id_wk").alias("catalognumber"),
            F.col("processingstatus")]
    cols += [F.col(c) for f in RECORD_FIELDS for c in variant_columns(f)]
    cols += [F.col(c) for c in CLASSIFIER_FIELDS]
    return cols


def load_occurrences(staging: DataFrame) -> DataFrame:
    """Specimen table from the staging export, one row per staging row.

    ``occid`` is the specimen id as decimal text and ``catalognumber`` the
    catalogue number.  All 64 field variants, the processing status and the
    classifier proposals are kept.
    """
    return staging.select(*occurrence_columns())


def image_url_per_specimen(image_staging: DataFrame) -> DataFrame:
    """Smallest non-NULL link per specimen id (binary string order, untrimmed)."""
    return (image_staging.groupBy("id_biodiversity_work")
            .agg(F.min("source_bkp").alias("originalurl")))


def register_images(image_staging: DataFrame, key_col: str | None = None) -> DataFrame:
    """One image per staging link, repeats included: ``(imgid, occid, originalurl, url)``.

    ``imgid`` is a unique key that is stable across reruns: taken from
    ``key_col`` when given, else derived from the row's file and position
    (``image_staging`` must then be a Parquet scan).  Every image of a
    specimen gets the same back-filled URL, the smallest of its links;
    ``url`` stays NULL.  The per-specimen URL is an aggregate (one row per
    id), so a specimen with very many links costs no more than its share.
    """
    keyed = image_staging if key_col else with_row_key(image_staging, "imgid")
    key = F.col(key_col) if key_col else F.col("imgid")
    urls = image_url_per_specimen(image_staging)
    return (keyed.select(key.alias("imgid"), "id_biodiversity_work")
            .join(urls, "id_biodiversity_work", "left")
            .select("imgid",
                    F.col("id_biodiversity_work").cast("string").alias("occid"),
                    "originalurl",
                    F.lit(None).cast("string").alias("url")))


def backfill_urls(images: DataFrame, image_staging: DataFrame) -> DataFrame:
    """Set each image's ``originalurl`` from the links of its specimen.

    An update by join on the id as text: matched images take the smallest
    link, unmatched ones keep their value.
    """
    urls = image_url_per_specimen(image_staging).select(
        F.col("id_biodiversity_work").cast("string").alias("occid"),
        F.col("originalurl").alias("_new_url"))
    return (images.join(urls, "occid", "left")
            .withColumn("originalurl", F.coalesce("_new_url", "originalurl"))
            .drop("_new_url")
            .select(*images.columns))


def seed_raw_labels(images: DataFrame) -> DataFrame:
    """One raw-label row per image, with ``rawstr`` NULL."""
    return images.select("imgid", F.lit(None).cast("string").alias("rawstr"))


def eligible(occurrences: DataFrame, status_col: str = "processingstatus") -> DataFrame:
    """Keep records whose status is NULL or anything but exactly ``unprocessed``."""
    return occurrences.filter(~F.col(status_col).eqNullSafe(EXCLUDED_STATUS))


def build_work_list(images: DataFrame, raw_labels: DataFrame,
                    occurrences: DataFrame) -> DataFrame:
    """The OCR work list: images ⋈ raw labels on imgid ⋈ eligible records on occid.

    ``url`` is ``originalurl`` unless it equals ``url`` (then NULL).  A
    specimen with n images and m eligible record rows yields n × m rows.
    """
    imgs = images.select("imgid", "occid",
                         F.nullif(F.col("originalurl"), F.col("url")).alias("url"))
    return (imgs.join(raw_labels.select("imgid", "rawstr"), "imgid")
            .join(eligible(occurrences), "occid")
            .drop("imgid"))


def work_list_from_staging(occurrence_staging: DataFrame,
                           image_staging: DataFrame) -> DataFrame:
    """Work list straight from the two staging tables.

    Equal to ``build_work_list`` over freshly registered images, whose raw
    labels are all NULL and whose imgid is not carried: links are first
    aggregated per specimen (smallest URL, number of links), joined to the
    eligible records, and each record row is then repeated once per link.
    Only one row per specimen crosses the join, so a specimen with very many
    links does not skew it.
    """
    links = (image_staging.groupBy("id_biodiversity_work")
             .agg(F.min("source_bkp").alias("url"), F.count(F.lit(1)).alias("_links")))
    return (eligible(occurrence_staging)
            .join(links, "id_biodiversity_work")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_links"))))
            .select(*occurrence_columns(), "url", F.lit(None).cast("string").alias("rawstr")))
