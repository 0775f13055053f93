"""Weak labels: which record field does each OCR word come from?

A word is matched against every already-transcribed field of its specimen's
work-list rows.  A field matches when, ignoring case, it contains the word
as a substring.  A word gets a label only when exactly one field matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.functions.text import byte_length, char_length, strip_spaces
from labelspark.operators.skew import salted_join
from labelspark.sources.tables import BOX_COLUMNS, CLASSIFIER_FIELDS

# Fields a word is matched against, in label order: ten record fields, then the
# collector names proposed by earlier classifiers.
LABEL_FIELDS = (
    "family", "recordedby", "verbatimeventdate", "recordnumber", "country",
    "stateprovince", "county", "verbatimlatitude", "verbatimlongitude", "lifestage",
    "rcby_rf", "rcby_svm", "rcby_nn", "rcby_knn", "rcby_log",
)

# Word-store columns carried along with each match so that later steps need
# not join the word store again.
CARRIED_COLUMNS = ("x", "y") + BOX_COLUMNS


def default_field_columns(fields: Sequence[str] = LABEL_FIELDS) -> dict[str, str]:
    """Work-list column of each field: the current (``_wk``) value of record fields."""
    return {f: (f if f in CLASSIFIER_FIELDS else f"{f}_wk") for f in fields}


def join_records(words: DataFrame, work_list: DataFrame,
                 fields: Sequence[str] = LABEL_FIELDS,
                 field_columns: Mapping[str, str] | None = None,
                 carry: Sequence[str] = CARRIED_COLUMNS,
                 rows_per_task: int = 1_000_000, max_salts: int = 4096) -> DataFrame:
    """Pair every word longer than one UTF-8 byte with each work-list row of its specimen.

    The upper-cased field values are computed once per work-list row, before
    the join, and the upper-cased, stripped word once per word.  Heavy
    specimens are salted (see ``salted_join``).
    """
    cols = field_columns or default_field_columns(fields)
    wl = work_list.select(
        "occid",
        *[F.col(cols[f]).alias(f"_f_{f}") for f in fields],
        *[F.upper(F.col(cols[f])).alias(f"_u_{f}") for f in fields])
    w = (words.filter(byte_length(F.col("text")) > 1)
         .select("id", "occid", "text", *carry)
         .withColumn("_needle", strip_spaces(F.upper(F.col("text")))))
    return salted_join(w, wl, "occid", rows_per_task=rows_per_task, max_salts=max_salts,
                       spread_by=["id"])


def match_fields(pairs: DataFrame, fields: Sequence[str] = LABEL_FIELDS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``in_<field>`` is the field's value when it contains the word, else NULL.

    A NULL field never matches; an all-space word matches every non-NULL field.
    """
    return pairs.select(
        "id", "occid", "text",
        *[F.when(F.instr(F.col(f"_u_{f}"), F.col("_needle")) > 0, F.col(f"_f_{f}"))
          .alias(f"in_{f}") for f in fields],
        *keep)


def field_containment(words: DataFrame, work_list: DataFrame,
                      fields: Sequence[str] = LABEL_FIELDS,
                      carry: Sequence[str] = (), **join_opts) -> DataFrame:
    """Field matches for every (word, work-list row) pair of a specimen."""
    pairs = join_records(words, work_list, fields, carry=carry, **join_opts)
    return match_fields(pairs, fields, keep=carry)


def match_count(fields: Sequence[str] = LABEL_FIELDS):
    """Number of non-NULL ``in_`` columns of a row."""
    return sum((F.col(f"in_{f}").isNotNull().cast("int") for f in fields), F.lit(0))


def exclusive_label(matches: DataFrame, fields: Sequence[str] = LABEL_FIELDS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Label each match row with its only matching field, or NULL.

    Rows whose stripped text has one character or fewer are dropped; rows
    with zero or several matching fields stay, unlabelled.
    """
    names = F.array_compact(F.array(*[
        F.when(F.col(f"in_{f}").isNotNull(), F.lit(f)) for f in fields]))
    return (matches.filter(char_length(strip_spaces(F.col("text"))) > 1)
            .select("id", "occid", "text",
                    F.when(F.size(names) == 1, F.get(names, 0)).alias("label"),
                    *keep))
