"""Weak labelling job: from stored OCR words and specimen records to a training table.

Stages, each written once to the run folder and read back by the next:

1. ``field_matches``: every word paired with every work-list row of its
   specimen, with the value of each of the 15 fields that contains it.
2. ``word_labels``: the single matching field of each pair, or NULL.
3. ``text_extent``: per specimen, the box of its words inside the margins.
4. ``layout_input``: labelled words scaled to their specimen's extent.
5. ``training_set``: rows whose six features lie within [0, 1].

The word boxes travel with the matches (the word store's ``id`` is unique),
so no stage joins the word store a second time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelspark.operators import labeling, layout
from labelspark.operators.records import work_list_from_staging
from labelspark.sources.stages import StageWriter
from labelspark.sources.tables import read_table

CONTAINMENT_COLUMNS = ("id", "occid", "text") + tuple(f"in_{f}" for f in labeling.LABEL_FIELDS)
LABEL_COLUMNS = ("id", "occid", "text", "label")
LAYOUT_COLUMNS = ("id", "occid", "text", "label") + layout.SCALED
TRAINING_COLUMNS = ("id", "occid", "text_len", "label") + layout.SCALED + ("text",)


class WeakLabelJob:
    """One run of the weak-labelling job; each stage is computed and written once."""

    def __init__(self, spark: SparkSession, root: str, stages: StageWriter | None = None,
                 rows_per_task: int = 1_000_000, max_salts: int = 4096, words: DataFrame | None = None):
        self.spark = spark
        self._words = words
        self.root = root
        self.stages = stages or StageWriter(spark, "weak-labels")
        self.join_opts = {"rows_per_task": rows_per_task, "max_salts": max_salts}

    @cached_property
    def words(self) -> DataFrame:
        """The word store: the table under the root, unless the job was given another."""
        return self._words if self._words is not None else read_table(self.spark, self.root, "hocr_results")

    @cached_property
    def work_list(self) -> DataFrame:
        return work_list_from_staging(read_table(self.spark, self.root, "occurrence_staging"),
                                      read_table(self.spark, self.root, "image_staging"))

    @cached_property
    def matches(self) -> DataFrame:
        df = labeling.field_containment(self.words, self.work_list,
                                        carry=labeling.CARRIED_COLUMNS, **self.join_opts)
        return self.stages.write(df, "field_matches")

    @cached_property
    def labels(self) -> DataFrame:
        df = labeling.exclusive_label(self.matches, keep=labeling.CARRIED_COLUMNS)
        return self.stages.write(df, "word_labels")

    @cached_property
    def extents(self) -> DataFrame:
        return self.stages.write(layout.text_extent(self.words), "text_extent")

    @cached_property
    def layout_input(self) -> DataFrame:
        df = layout.scale_to_extent(self.labels, self.extents, **self.join_opts)
        return self.stages.write(df, "layout_input")

    @cached_property
    def training(self) -> DataFrame:
        return self.stages.write(layout.training_rows(self.layout_input), "training_set")


def field_containment(spark: SparkSession, root: str) -> DataFrame:
    """For each word and each work-list row of its specimen, which of 15 fields contain it."""
    return WeakLabelJob(spark, root).matches.select(*CONTAINMENT_COLUMNS)


def exclusive_word_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each word's only containing field, NULL when none or several contain it."""
    return WeakLabelJob(spark, root).labels.select(*LABEL_COLUMNS)


def text_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per specimen, the extent of the words inside the image margins."""
    return WeakLabelJob(spark, root).extents.select("occid", *layout.EXTENT_COLUMNS)


def scaled_layout_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled words' box origins scaled to their specimen's text extent."""
    return WeakLabelJob(spark, root).layout_input.select(*LAYOUT_COLUMNS)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, position-scaled words ready for training."""
    return WeakLabelJob(spark, root).training.select(*TRAINING_COLUMNS)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Training words and specimens per label, and each label's share of all rows.

    The share divides by a sum over the per-label rows (one per label, so a
    handful), not over the training rows.
    """
    train = WeakLabelJob(spark, root).training
    per_label = (train.groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n_words"),
                      F.count_distinct("occid").alias("n_specimens")))
    total = F.sum("n_words").over(Window.partitionBy())
    return per_label.select("label", "n_words", "n_specimens",
                            (F.col("n_words") / total).alias("share"))


def field_match_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How many rows and words match no field, one field, or several."""
    matches = WeakLabelJob(spark, root).matches
    return (matches.withColumn("n_matches", labeling.match_count())
            .groupBy("n_matches")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_words")))


def specimen_ocr_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per specimen with stored words: words, labelled words and training words."""
    job = WeakLabelJob(spark, root)
    stored = (job.words.filter(F.col("processed") == 2).groupBy("occid")
              .agg(F.count(F.lit(1)).alias("n_words")))
    labelled = (job.labels.filter(F.col("label").isNotNull()).groupBy("occid")
                .agg(F.count_distinct("id").alias("n_labelled")))
    training = job.training.groupBy("occid").agg(F.count_distinct("id").alias("n_training"))
    return (stored.join(labelled, "occid", "left").join(training, "occid", "left")
            .select("occid", "n_words",
                    F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
                    F.coalesce("n_training", F.lit(0)).alias("n_training"),
                    (F.coalesce("n_labelled", F.lit(0)) / F.col("n_words")).alias("labelled_share")))


# Reference SQL (DuckDB dialect) over views named after the tables; tests
# compare the jobs above with these statements.  Upper-casing in DuckDB maps
# characters one to one, so texts with characters such as "ß" must be
# checked by other means.

_RECORD_FIELDS_SQL = ", ".join(
    f"o.{labeling.default_field_columns()[f]} AS {f}" for f in labeling.LABEL_FIELDS)

WORK_LIST_SQL = f"""
links AS (
  SELECT id_biodiversity_work, min(source_bkp) AS url
  FROM image_staging GROUP BY id_biodiversity_work
),
work AS (
  SELECT CAST(o.id_biodiversity_work AS VARCHAR) AS occid, o.specimen_id_wk AS catalognumber,
         l.url, {_RECORD_FIELDS_SQL}
  FROM occurrence_staging o
  JOIN image_staging i ON i.id_biodiversity_work = o.id_biodiversity_work
  JOIN links l ON l.id_biodiversity_work = o.id_biodiversity_work
  WHERE o.processingstatus IS NULL OR o.processingstatus <> 'unprocessed'
)"""

_MATCH_COLUMNS_SQL = ",\n         ".join(
    f"CASE WHEN strpos(upper(w.{f}), trim(upper(h.text), ' ')) > 0 THEN w.{f} END AS in_{f}"
    for f in labeling.LABEL_FIELDS)

_LABEL_COUNT_SQL = " + ".join(f"CAST(in_{f} IS NOT NULL AS INTEGER)" for f in labeling.LABEL_FIELDS)
_LABEL_NAME_SQL = ", ".join(f"CASE WHEN in_{f} IS NOT NULL THEN '{f}' END"
                            for f in labeling.LABEL_FIELDS)

_MARGIN_SQL = " AND ".join(
    ["x > 100", "y > 100"]
    + [f"{lvl}_x0 > 10 AND {lvl}_y0 > 10 AND {lvl}_x1 < x - 10 AND {lvl}_y1 < y - 10"
       for lvl in ("area", "line", "word")]
    + ["length(trim(text, ' ')) > 1"])

_EXTENT_AGGS_SQL = ", ".join(
    f"min({lvl}_x0) AS min_{lvl}_x0, min({lvl}_y0) AS min_{lvl}_y0, "
    f"max({lvl}_x1) AS max_{lvl}_x1, max({lvl}_y1) AS max_{lvl}_y1"
    for lvl in ("area", "line", "word"))

_SCALED_SQL = ",\n         ".join(
    f"CASE WHEN e.max_{lvl}_{far} - e.min_{lvl}_{a} = 0 THEN NULL "
    f"ELSE (r.{lvl}_{a} - e.min_{lvl}_{a}) / (e.max_{lvl}_{far} - e.min_{lvl}_{a}) END "
    f"AS scaled_{lvl}_{a}"
    for lvl in ("area", "line", "word") for a, far in (("x0", "x1"), ("y0", "y1")))

_PAST_MIN_SQL = " AND ".join(f"r.{lvl}_{a} > e.min_{lvl}_{a}"
                             for lvl in ("area", "line", "word") for a in ("x0", "y0"))

_IN_RANGE_SQL = " AND ".join(f"{c} BETWEEN 0 AND 1" for c in layout.SCALED)

WEAK_LABEL_CTES_SQL = f"""WITH {WORK_LIST_SQL},
matches AS (
  SELECT h.id, h.occid, h.text,
         {_MATCH_COLUMNS_SQL}
  FROM hocr_results h JOIN work w ON h.occid = w.occid
  WHERE strlen(h.text) > 1
),
labels AS (
  SELECT id, occid, text,
         CASE WHEN {_LABEL_COUNT_SQL} = 1 THEN coalesce({_LABEL_NAME_SQL}) END AS label
  FROM matches WHERE length(trim(text, ' ')) > 1
),
extent AS (
  SELECT occid, {_EXTENT_AGGS_SQL}
  FROM hocr_results WHERE {_MARGIN_SQL} GROUP BY occid
),
layout AS (
  SELECT DISTINCT l.id, l.occid, l.text, l.label,
         {_SCALED_SQL}
  FROM labels l JOIN extent e ON l.occid = e.occid JOIN hocr_results r ON l.id = r.id
  WHERE l.label IS NOT NULL AND {_PAST_MIN_SQL}
),
training AS (
  SELECT id, occid, CAST(strlen(trim(text, ' ')) AS INTEGER) AS text_len, label,
         {", ".join(layout.SCALED)}, text
  FROM layout WHERE {_IN_RANGE_SQL}
)
"""

FIELD_CONTAINMENT_SQL = WEAK_LABEL_CTES_SQL + "SELECT * FROM matches"
EXCLUSIVE_WORD_LABELS_SQL = WEAK_LABEL_CTES_SQL + "SELECT * FROM labels"
TEXT_EXTENT_SQL = WEAK_LABEL_CTES_SQL + "SELECT * FROM extent"
SCALED_LAYOUT_FEATURES_SQL = WEAK_LABEL_CTES_SQL + "SELECT * FROM layout"
TRAINING_SET_SQL = WEAK_LABEL_CTES_SQL + "SELECT * FROM training"
LABEL_COVERAGE_SQL = WEAK_LABEL_CTES_SQL + """
SELECT label, count(*) AS n_words, count(DISTINCT occid) AS n_specimens,
       count(*) / sum(count(*)) OVER () AS share
FROM training GROUP BY label"""
FIELD_MATCH_MULTIPLICITY_SQL = WEAK_LABEL_CTES_SQL + f"""
SELECT {_LABEL_COUNT_SQL} AS n_matches, count(*) AS n_rows, count(DISTINCT id) AS n_words
FROM matches GROUP BY 1"""
SPECIMEN_OCR_SUMMARY_SQL = WEAK_LABEL_CTES_SQL + """
SELECT s.occid, s.n_words, coalesce(l.n, 0) AS n_labelled, coalesce(t.n, 0) AS n_training,
       coalesce(l.n, 0) / s.n_words AS labelled_share
FROM (SELECT occid, count(*) AS n_words FROM hocr_results WHERE processed = 2 GROUP BY occid) s
LEFT JOIN (SELECT occid, count(DISTINCT id) AS n FROM labels WHERE label IS NOT NULL GROUP BY occid) l
  ON l.occid = s.occid
LEFT JOIN (SELECT occid, count(DISTINCT id) AS n FROM training GROUP BY occid) t ON t.occid = s.occid"""
