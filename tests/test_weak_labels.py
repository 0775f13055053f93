import pytest

from labelspark.plans import weak_labels as wl
from tests.oracle import assert_same, duck

QUERIES = [
    ("field_containment", wl.field_containment, wl.FIELD_CONTAINMENT_SQL),
    ("exclusive_word_labels", wl.exclusive_word_labels, wl.EXCLUSIVE_WORD_LABELS_SQL),
    ("text_extent", wl.text_extent, wl.TEXT_EXTENT_SQL),
    ("scaled_layout_features", wl.scaled_layout_features, wl.SCALED_LAYOUT_FEATURES_SQL),
    ("training_set", wl.training_set, wl.TRAINING_SET_SQL),
    ("label_coverage", wl.label_coverage, wl.LABEL_COVERAGE_SQL),
    ("field_match_multiplicity", wl.field_match_multiplicity, wl.FIELD_MATCH_MULTIPLICITY_SQL),
    ("specimen_ocr_summary", wl.specimen_ocr_summary, wl.SPECIMEN_OCR_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), duck(root), sql)
    assert n > 0


def test_salted_joins_give_the_same_rows(spark, odd):
    """A threshold low enough that every specimen with over 3 rows is heavy and salted."""
    from tests.oracle import rows_of_spark
    plain = wl.WeakLabelJob(spark, odd)
    salted = wl.WeakLabelJob(spark, odd, rows_per_task=3, max_salts=7)
    cols = list(wl.TRAINING_COLUMNS)
    assert rows_of_spark(salted.training, cols) == rows_of_spark(plain.training, cols)
    cols = list(wl.CONTAINMENT_COLUMNS)
    assert rows_of_spark(salted.matches, cols) == rows_of_spark(plain.matches, cols)


def test_salted_join_spreads_a_heavy_key(spark):
    from pyspark.sql import functions as F
    from labelspark.operators.skew import salted_join
    big = spark.range(0, 5000).select(F.col("id"), F.when(F.col("id") < 4000, F.lit("hot"))
                                      .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
                                      .alias("occid"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3)], "occid string, v int")
    joined = salted_join(big, small, "occid", rows_per_task=500, max_salts=16, spread_by=["id"])
    assert joined.count() == 4000 * 2 + 20
    from labelspark.operators.skew import heavy_keys
    assert [tuple(r) for r in heavy_keys(big, "occid", 500).collect()] == [("hot", 8)]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_labelling_plans_stay_in_the_jvm(spark, sf0001):
    """No Python evaluation, Cartesian product or nested-loop join in labelling and layout."""
    from labelspark.operators import labeling, layout
    job = wl.WeakLabelJob(spark, sf0001)
    plans = [
        labeling.field_containment(job.words, job.work_list, carry=labeling.CARRIED_COLUMNS),
        labeling.exclusive_label(job.matches, keep=labeling.CARRIED_COLUMNS),
        layout.text_extent(job.words),
        layout.scale_to_extent(job.labels, job.extents),
        layout.training_rows(job.layout_input),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, text
