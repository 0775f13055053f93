"""Global row positions and exact quantiles without a single-partition window.

``Window.orderBy(...)`` with no partition runs in one task.  Instead, rows
are range-partitioned on the ordering columns and the bucketed rows are
written once (so every later step sees the same buckets).  Counting rows
per (group, bucket) gives a table as small as groups × buckets; prefix sums
over it give each bucket's offset, and a row's position is its bucket's
offset plus its rank inside the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.sources.stages import StageWriter

BUCKET = "_bucket"


def positions(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
              name: str = "pos", buckets: int | None = None,
              stages: StageWriter | None = None, weight: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group, by ``order``.

    ``order`` must be a total order within each group for the positions to
    be reproducible.  Each bucket is a range of the ordering, so the
    per-bucket numbering handles about ``rows / buckets`` rows per task.
    With ``weight``, a row stands for that many copies and its position is
    the position of its first copy (a running sum of weights).  Without
    ``buckets``, Spark's shuffle settings size them by the data.
    """
    spark = df.sparkSession
    stages = stages or StageWriter(spark, "positions")
    keys = list(groups) + list(order)
    bucketed = stages.write(
        df.repartitionByRange(*([buckets] if buckets else []), *keys).withColumn(BUCKET, F.spark_partition_id()),
        f"bucketed-{name}")
    w = F.col(weight) if weight else F.lit(1)
    counts = bucketed.groupBy(*groups, BUCKET).agg(F.sum(w).alias("_n"))
    before = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    inside = Window.partitionBy(BUCKET, *groups).orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(w).over(earlier), F.lit(0)) if weight else \
        F.row_number().over(inside) - 1
    return (bucketed.join(F.broadcast(offsets.select(*groups, BUCKET, "_offset")),
                          list(groups) + [BUCKET])
            .withColumn(name, (F.col("_offset") + within).cast("long"))
            .drop(BUCKET, "_offset"))


def contiguous_folds(df: DataFrame, order: Sequence[str], k: int = 4,
                     stages: StageWriter | None = None) -> DataFrame:
    """Split rows, in ``order``, into ``k`` consecutive runs; larger runs first.

    Run sizes differ by at most one (10 rows give 3, 3, 2, 2); ``fold`` is
    the 0-based run number.
    """
    placed = positions(df, order, name="_pos", stages=stages)
    total = df.count()
    q, r = divmod(total, k)
    big = r * (q + 1)
    pos = F.col("_pos")
    fold = F.when(pos < big, F.floor(pos / (q + 1))) \
        .otherwise(F.lit(r) + F.floor((pos - big) / max(q, 1)))
    return placed.withColumn("fold", fold.cast("int")).drop("_pos")


def exact_quantiles(long: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], stages: StageWriter | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    For ``n`` non-NULL values the quantile ``p`` lies at 0-based position
    ``h = p (n - 1)``; the result is ``v[floor h] + (h - floor h)(v[ceil h] -
    v[floor h])``.  Values are first counted per (group, value), so long runs
    of equal values (small integer columns) shrink to one row each and no
    task has to order them; each distinct value then covers the positions
    ``[first, first + count)``.  The needed order statistics are found by a
    join with a broadcast table of groups × probs × 2 target positions.
    Returns one row per group with a column ``q<index>`` per prob.
    """
    vals = long.filter(F.col(value).isNotNull()).select(
        *groups, F.col(value).cast("double").alias("_v"))
    counted = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_w"))
    placed = positions(counted, ["_v"], groups, name="_pos", stages=stages, weight="_w")
    sizes = counted.groupBy(*groups).agg(F.sum("_w").alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_n") - 1)
        targets.append(F.struct(F.lit(i).alias("i"), h.alias("h"),
                                F.floor(h).cast("long").alias("lo"),
                                F.ceil(h).cast("long").alias("hi")))
    wanted = (sizes.select(*groups, F.explode(F.array(*targets)).alias("t"))
              .select(*groups, "t.*")
              .select(*groups, "i", "h", "lo", "hi",
                      F.explode(F.array("lo", "hi")).alias("_r")).distinct()
              .withColumn("_g", F.lit(0)))
    p, t = placed.withColumn("_g", F.lit(0)).alias("p"), F.broadcast(wanted.alias("t"))
    cond = (F.col("p._g") == F.col("t._g")) & (F.col("p._pos") <= F.col("t._r")) & \
        (F.col("t._r") < F.col("p._pos") + F.col("p._w"))
    for g in groups:
        cond = cond & F.col(f"p.{g}").eqNullSafe(F.col(f"t.{g}"))
    picked = p.join(t, cond).select(*[F.col(f"t.{g}").alias(g) for g in groups],
                                    "t.i", "t.h", "t.lo", "t.hi", "t._r", "p._v")
    per_target = (picked.groupBy(*groups, "i", "h", "lo", "hi")
                  .agg(F.max_by("_v", F.col("_r") == F.col("lo")).alias("v_lo"),
                       F.max_by("_v", F.col("_r") == F.col("hi")).alias("v_hi"))
                  .withColumn("q", F.col("v_lo") + (F.col("h") - F.col("lo"))
                              * (F.col("v_hi") - F.col("v_lo"))))
    return (per_target.groupBy(*groups).pivot("i", list(range(len(probs))))
            .agg(F.first("q"))
            .select(*groups, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]))
