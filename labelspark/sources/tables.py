"""Typed scans of the tables the jobs read.

Every table is stored as ``<root>/<name>.parquet``.  Reading with an
explicit schema keeps the plan free of schema inference and lets Catalyst
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 16 transcribed record fields, in the order the staging export holds them.
RECORD_FIELDS = (
    "recordedby", "verbatimeventdate", "identifiedby", "dateidentified", "family",
    "scientificname", "recordnumber", "country", "stateprovince", "county",
    "locality", "verbatimlatitude", "verbatimlongitude", "lifestage", "habitat",
    "individualcount",
)

# The PDA capture column of each record field (spellings vary by field).
PDA_COLUMNS = {
    "recordedby": "recorded_by_pda",
    "verbatimeventdate": "verbatim_event_date_pda",
    "identifiedby": "identifiedby_pda",
    "dateidentified": "dateidentified_pda",
    "family": "family_pda",
    "scientificname": "scientificname_pda",
    "recordnumber": "record_number_pda",
    "country": "country_pda",
    "stateprovince": "state_province_pda",
    "county": "county_pda",
    "locality": "locality_pda",
    "verbatimlatitude": "verbatim_latitude_pda",
    "verbatimlongitude": "verbatim_longitude_pda",
    "lifestage": "life_stage_pda",
    "habitat": "habitat_pda",
    "individualcount": "individualcount_pda",
}

# Collector names proposed earlier by other classifiers, stored with each record.
CLASSIFIER_FIELDS = ("rcby_rf", "rcby_svm", "rcby_nn", "rcby_knn", "rcby_log")

LEVELS = ("area", "line", "word")
BOX_COLUMNS = tuple(f"{lvl}_{c}" for lvl in LEVELS for c in ("x0", "y0", "x1", "y1"))


def variant_columns(field: str) -> tuple[str, str, str, str]:
    """Current, original, backup and PDA column of one record field."""
    return (f"{field}_wk", f"{field}_wk_o", f"{field}_bkp", PDA_COLUMNS[field])


def _strings(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


OCCURRENCE_STAGING = T.StructType(
    [T.StructField("id_biodiversity_work", T.LongType()),
     T.StructField("specimen_id_wk", T.StringType()),
     T.StructField("processingstatus", T.StringType())]
    + _strings(c for f in RECORD_FIELDS for c in variant_columns(f))
    + _strings(CLASSIFIER_FIELDS))

IMAGE_STAGING = T.StructType([
    T.StructField("id_biodiversity_work", T.LongType()),
    T.StructField("source_bkp", T.StringType()),
])

HOCR_RESULTS = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("occid", T.StringType()),
     T.StructField("catalognumber", T.StringType()),
     T.StructField("filename", T.StringType()),
     T.StructField("processed", T.IntegerType()),
     T.StructField("x", T.IntegerType()),
     T.StructField("y", T.IntegerType()),
     T.StructField("area_id", T.StringType()),
     T.StructField("line_id", T.StringType()),
     T.StructField("word_id", T.StringType()),
     T.StructField("text", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in BOX_COLUMNS])

HOCR_DOCS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("hocr", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

COLLECTOR_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("recordedby", T.StringType()),
])

COLLECTOR_TEXTS = T.StructType([
    T.StructField("occid", T.StringType()),
    T.StructField("array_to_string", T.StringType()),
])

SCHEMAS = {
    "occurrence_staging": OCCURRENCE_STAGING,
    "image_staging": IMAGE_STAGING,
    "hocr_results": HOCR_RESULTS,
    "hocr_docs": HOCR_DOCS,
    "image_files": IMAGE_FILES,
    "collector_catalog": COLLECTOR_CATALOG,
    "collector_texts": COLLECTOR_TEXTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
