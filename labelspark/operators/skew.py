"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge or hash join sends all rows of a key to one task.  When a
single specimen holds a third of the words, that task does a third of the
work.  ``salted_join`` counts rows per key with a cheap aggregate (partial
aggregation runs map-side, so the count itself is not skewed) and takes the
keys with more rows than one task should handle, at most ``max_keys`` of the
heaviest.  Each such key gets ``ceil(rows / rows_per_task)`` buckets (at most
``max_salts``): its rows on the large side are spread over the buckets by a
hash, and its rows on the small side are repeated once per bucket.  Light
keys join as usual.  The heavy-key table has at most ``max_keys`` rows, so
broadcasting it has a proven size bound; any heavy key beyond the first
``max_keys`` is left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def heavy_keys(df: DataFrame, key: str, rows_per_task: int = 1_000_000,
               max_keys: int = 10_000, max_salts: int = 4096) -> DataFrame:
    """Up to ``max_keys`` heaviest keys above ``rows_per_task`` rows, with their bucket count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.filter(F.col("_n") > rows_per_task)
            .orderBy(F.desc("_n")).limit(max_keys)
            .select(key, F.least(F.ceil(F.col("_n") / rows_per_task), F.lit(max_salts))
                    .cast("int").alias(SALTS)))


def salted_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner",
                rows_per_task: int = 1_000_000, max_keys: int = 10_000, max_salts: int = 4096,
                spread_by: Sequence[str] | None = None) -> DataFrame:
    """Equi-join ``large`` with ``small`` on ``key``, salting heavy keys.

    ``how`` is ``inner`` or ``left`` (``large`` on the left).  ``spread_by``
    (default: all columns of ``large``) picks a row's bucket and must make it
    deterministic, so that a recomputed task gets the same rows.  The join
    sorts and merges, so neither side has to fit in memory.
    """
    hot = heavy_keys(large, key, rows_per_task, max_keys, max_salts)
    rows = hot.collect()
    if not rows:
        return large.join(small.hint("merge"), key, how)
    hot = F.broadcast(large.sparkSession.createDataFrame(rows, hot.schema))
    spread = [F.col(c) for c in (spread_by or large.columns)]
    big = (large.join(hot, key, "left")
           .withColumn(SALT, F.when(F.col(SALTS).isNotNull(),
                                    F.pmod(F.xxhash64(*spread), F.col(SALTS)))
                       .otherwise(F.lit(0)).cast("int"))
           .drop(SALTS))
    rep = (small.join(hot, key, "left")
           .withColumn(SALT, F.explode(F.when(F.col(SALTS).isNotNull(),
                                              F.sequence(F.lit(0), F.col(SALTS) - 1))
                                       .otherwise(F.array(F.lit(0)))))
           .drop(SALTS))
    return big.join(rep.hint("merge"), [key, SALT], how).drop(SALT)
