"""Quality reports over the staging export and the OCR word store.

All are grouped aggregations.  Where a report needs distinct values inside
groups, it first aggregates to distinct (group, value) pairs, so map-side
partial aggregation shrinks a heavy group before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.sources.tables import BOX_COLUMNS, RECORD_FIELDS, variant_columns

WORD, CLAIM = 2, 1


def stored_words(words: DataFrame) -> DataFrame:
    """Word rows of the store (``processed = 2``), claim markers excluded."""
    return words.filter(F.col("processed") == WORD)


def top_ranked(df: DataFrame, k: int, order: Sequence) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps its
    best ``k``); the rank is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def staging_duplicates(staging: DataFrame, key: str = "id_biodiversity_work") -> DataFrame:
    """Ids loaded more than once: row count and number of distinct versions.

    Versions are counted by grouping on every column (NULL equals NULL),
    then counting the groups per id.
    """
    versions = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") > 1))


def orphan_links(image_staging: DataFrame, staging: DataFrame,
                 key: str = "id_biodiversity_work") -> DataFrame:
    """Image-link ids with no staging record: links and distinct non-NULL URLs."""
    links = image_staging.groupBy(key).agg(F.count(F.lit(1)).alias("n_links"),
                                           F.count_distinct("source_bkp").alias("n_urls"))
    return links.join(staging.select(key), key, "left_anti")


def catalog_number_conflicts(staging: DataFrame) -> DataFrame:
    """Catalogue numbers carried by two or more specimen ids, with the sorted ids."""
    pairs = (staging.filter(F.col("specimen_id_wk").isNotNull())
             .select("specimen_id_wk", "id_biodiversity_work").distinct())
    return (pairs.groupBy("specimen_id_wk")
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.array_sort(F.collect_list("id_biodiversity_work")).alias("ids"))
            .filter(F.col("n_ids") >= 2))


def field_variant_disagreement(staging: DataFrame,
                               fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Per record field: current values, and disagreements with each variant.

    One pass computes all 64 counts; ``stack`` then turns them into one row
    per field.
    """
    def differs(a, b):
        return F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))

    aggs = []
    for i, f in enumerate(fields):
        cur, orig, bkp, pda = variant_columns(f)
        aggs += [F.count(cur).alias(f"c{i}"), differs(cur, orig).alias(f"o{i}"),
                 differs(cur, bkp).alias(f"b{i}"), differs(cur, pda).alias(f"p{i}")]
    wide = staging.agg(*aggs)
    stack = ", ".join(f"'{f}', c{i}, o{i}, b{i}, p{i}" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) AS "
        "(field, n_current, n_original_differs, n_backup_differs, n_pda_differs)")


def specimen_states(words: DataFrame) -> DataFrame:
    """Per occid of the word store: stored words, files and claim markers."""
    is_word = F.col("processed") == WORD
    return (words.groupBy("occid")
            .agg(F.count_if(is_word).alias("n_words"),
                 F.count_distinct(F.when(is_word, F.col("filename"))).alias("n_files"),
                 F.count_if(F.col("processed") == CLAIM).alias("n_claims"))
            .withColumn("state", F.when(F.col("n_words") > 0, F.lit("done"))
                        .otherwise(F.lit("claimed"))))


def status_backlog(staging: DataFrame, words: DataFrame) -> DataFrame:
    """Specimens per processing status, split by OCR state."""
    specimens = (staging.select("processingstatus",
                                F.col("id_biodiversity_work").cast("string").alias("occid"))
                 .distinct())
    states = specimen_states(words).select("occid", "n_words", "n_claims")
    joined = specimens.join(states, "occid", "left")
    return (joined.groupBy("processingstatus")
            .agg(F.count(F.lit(1)).alias("n_specimens"),
                 F.count_if(F.col("n_words") > 0).alias("n_with_words"),
                 F.count_if((F.col("n_words") == 0) & (F.col("n_claims") > 0))
                 .alias("n_claimed_only"),
                 F.count_if(F.col("n_words").isNull()).alias("n_untouched")))


def words_without_record(words: DataFrame, staging: DataFrame) -> DataFrame:
    """Specimens with stored words but no staging record (matched as text)."""
    stored = stored_words(words).groupBy("occid").agg(F.count(F.lit(1)).alias("n_words"),
                                                      F.count_distinct("filename").alias("n_files"))
    known = staging.select(F.col("id_biodiversity_work").cast("string").alias("occid"))
    return stored.join(known, "occid", "left_anti")


def collector_frequency(staging: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` collector names carried by the most distinct specimens."""
    counts = (staging.filter(F.col("recordedby_wk").isNotNull())
              .select(F.col("recordedby_wk").alias("recordedby"), "id_biodiversity_work")
              .distinct()
              .groupBy("recordedby").agg(F.count(F.lit(1)).alias("n_specimens")))
    return top_ranked(counts, k, [F.desc("n_specimens"), F.asc("recordedby")]).select(
        "rank", "recordedby", "n_specimens")


def frequent_texts(words: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent stored word texts, with their specimen counts."""
    per_pair = (stored_words(words).filter(F.col("text").isNotNull())
                .groupBy("text", "occid").agg(F.count(F.lit(1)).alias("_n")))
    counts = per_pair.groupBy("text").agg(F.sum("_n").alias("n_rows"),
                                          F.count(F.lit(1)).alias("n_specimens"))
    return top_ranked(counts, k, [F.desc("n_rows"), F.asc("text")]).select(
        "rank", "text", "n_rows", "n_specimens")


COPY_KEY = ("occid", "catalognumber", "filename", "area_id", "line_id", "word_id", "text") \
    + BOX_COLUMNS


def dedupe_words(words: DataFrame, key: Sequence[str] = COPY_KEY, rows_per_task: int = 500_000) -> DataFrame:
    """One row per set of copied word rows, with the smallest id and that row's values.

    Rows are copies when all ``key`` columns are equal (NULL equals NULL).
    The other columns come from the smallest-id row via ``min_by``.  Nearly
    every row is a group of its own, so adding up before the shuffle would only
    fill memory; rows are dealt by key first, about ``rows_per_task`` to a task.
    """
    rest = [c for c in words.columns if c not in key and c != "id"]
    tasks = max(math.ceil(words.count() / rows_per_task), words.sparkSession.sparkContext.defaultParallelism)
    return (stored_words(words).repartition(tasks, *key).groupBy(*key)
            .agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in rest])
            .select(*words.columns))


def raw_label_strings(words: DataFrame) -> DataFrame:
    """Each sheet's OCR words joined in recognition order, per (occid, filename).

    Copies with the same ``word_id`` in a sheet are reduced to the smallest
    id first; the words are then ordered by the number after the last ``_``
    of ``word_id``, then id.
    """
    kept = (stored_words(words).filter(F.col("text").isNotNull())
            .groupBy("occid", "filename", "word_id")
            .agg(F.min("id").alias("id"), F.min_by("text", "id").alias("text")))
    pos = F.substring_index(F.col("word_id"), "_", -1).try_cast("int")
    ordered = F.array_sort(F.collect_list(F.struct(pos.alias("pos"), F.col("id"), F.col("text"))))
    return (kept.groupBy("occid", "filename")
            .agg(ordered.alias("_words"))
            .select("occid", "filename",
                    F.array_join(F.transform("_words", lambda w: w["text"]), " ").alias("rawstr"),
                    F.size("_words").cast("int").alias("n_words")))


def pending(work_list: DataFrame, words: DataFrame) -> DataFrame:
    """Work-list specimens with no row at all in the word store.

    One row per occid with its smallest catalogue number and URL.  The word
    store is reduced to distinct occids before the anti-join.
    """
    present = words.select("occid").distinct()
    return (work_list.join(present, "occid", "left_anti")
            .groupBy("occid")
            .agg(F.min("catalognumber").alias("catalognumber"), F.min("url").alias("url")))


def approx_vocabulary(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct word texts and of specimens with words."""
    return stored_words(words).agg(
        F.approx_count_distinct("text", rsd).cast("double").alias("n_texts"),
        F.approx_count_distinct("occid", rsd).cast("double").alias("n_specimens"))


def approx_collectors_per_country(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country value: exact rows, estimated distinct collectors."""
    return (staging.groupBy("country_wk")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("recordedby_wk", rsd).cast("double")
                 .alias("n_collectors")))


def approx_box_heights(words: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of box heights per level.

    ``percentile_approx`` merges partial sketches, so each level's group is
    combined map-side; ``n`` is exact.
    """
    heights = stored_words(words).selectExpr(
        "stack(3, 'area', area_y1 - area_y0, 'line', line_y1 - line_y0, "
        "'word', word_y1 - word_y0) AS (level, h)").filter(F.col("h").isNotNull())
    q = F.percentile_approx("h", [0.1, 0.5, 0.9], accuracy)
    return (heights.groupBy("level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("level", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
