import pytest


def test_split_hash_example(spark):
    from pyspark.sql import functions as F
    from labelspark.functions.keys import split_bucket
    row = spark.range(1).select(split_bucket(42, F.lit(7)).alias("h")).collect()[0]
    assert row.h == 5407


def test_folds_sizes(spark):
    from labelspark.operators.ordering import contiguous_folds
    df = spark.createDataFrame([(i, "a") for i in range(10)], "id long, label string")
    folds = {r.id: r.fold for r in contiguous_folds(df, ["id", "label"], 4).collect()}
    assert [folds[i] for i in range(10)] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3]


def test_exact_quantiles_interpolate(spark):
    from labelspark.operators.ordering import exact_quantiles
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("h", 5.0)],
                               "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75])
           .collect()}
    assert got["g"] == (1.75, 2.5, 4.75)
    assert got["h"] == (5.0, 5.0, 5.0)


def test_exact_quantiles_with_heavy_ties(spark):
    import numpy as np
    from labelspark.operators.ordering import exact_quantiles
    values = [3] * 500 + [4] * 300 + [7] * 5 + [9]
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("h", 1.0), ("h", 2.0)],
                               "g string, v double")
    out = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.999])
    got = {r.g: (r.q0, r.q1, r.q2, r.q3) for r in out.collect()}
    want = tuple(float(np.quantile(values, q)) for q in (0.25, 0.5, 0.75, 0.999))
    assert got["g"] == pytest.approx(want)
    assert got["h"] == pytest.approx((1.25, 1.5, 1.75, 1.999))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
