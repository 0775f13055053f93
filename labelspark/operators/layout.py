"""Layout features: where on the sheet does each labelled word sit?

Each specimen's text extent is the bounding box of its words that lie well
inside the image.  A labelled word's box origins are scaled to that extent,
giving six position features in [0, 1] for words inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.functions.text import byte_length, char_length, strip_spaces
from labelspark.operators.skew import salted_join
from labelspark.sources.tables import LEVELS

ORIGINS = tuple(f"{lvl}_{a}" for lvl in LEVELS for a in ("x0", "y0"))
SCALED = tuple(f"scaled_{lvl}_{a}" for lvl in ("area", "line", "word") for a in ("x0", "y0"))
EXTENT_COLUMNS = tuple(
    c for lvl in LEVELS
    for c in (f"min_{lvl}_x0", f"min_{lvl}_y0", f"max_{lvl}_x1", f"max_{lvl}_y1"))


def margin_condition(margin: float = 10, min_size: int = 100) -> Column:
    """All strict margin tests; a NULL anywhere fails the row."""
    x, y = F.col("x"), F.col("y")
    cond = (x > min_size) & (y > min_size)
    for lvl in LEVELS:
        cond = (cond & (F.col(f"{lvl}_x0") > margin) & (F.col(f"{lvl}_y0") > margin)
                & (F.col(f"{lvl}_x1") < x - margin) & (F.col(f"{lvl}_y1") < y - margin))
    cond = cond & (char_length(strip_spaces(F.col("text"))) > 1)
    return F.coalesce(cond, F.lit(False))


def inside_margins(words: DataFrame, margin: float = 10, min_size: int = 100) -> DataFrame:
    """Words of images larger than ``min_size`` whose boxes keep ``margin`` from every edge."""
    return words.filter(margin_condition(margin, min_size))


def text_extent(words: DataFrame, margin: float = 10, min_size: int = 100, key: str = "occid") -> DataFrame:
    """Per specimen (or other ``key``): smallest origins and largest far edges of words inside the margins.

    A grouped min/max with map-side partial aggregation, so a specimen with
    a very large share of the words costs one partial row per task.
    """
    aggs = []
    for lvl in LEVELS:
        aggs += [F.min(f"{lvl}_x0").alias(f"min_{lvl}_x0"),
                 F.min(f"{lvl}_y0").alias(f"min_{lvl}_y0"),
                 F.max(f"{lvl}_x1").alias(f"max_{lvl}_x1"),
                 F.max(f"{lvl}_y1").alias(f"max_{lvl}_y1")]
    return inside_margins(words, margin, min_size).groupBy(key).agg(*aggs)


def _past_minima() -> Column:
    cond = F.lit(True)
    for lvl in LEVELS:
        cond = (cond & (F.col(f"{lvl}_x0") > F.col(f"min_{lvl}_x0"))
                & (F.col(f"{lvl}_y0") > F.col(f"min_{lvl}_y0")))
    return cond


def _scaled_origins() -> list[Column]:
    scaled = []
    for lvl in ("area", "line", "word"):
        for a, far in (("x0", "x1"), ("y0", "y1")):
            lo = F.col(f"min_{lvl}_{a}")
            scaled.append(F.try_divide(F.col(f"{lvl}_{a}") - lo, F.col(f"max_{lvl}_{far}") - lo)
                          .alias(f"scaled_{lvl}_{a}"))
    return scaled


def scale_to_extent(labelled: DataFrame, extents: DataFrame, rows_per_task: int = 1_000_000,
                    max_salts: int = 4096) -> DataFrame:
    """Scaled origins of labelled words strictly past their specimen's minima.

    ``labelled`` carries the word boxes.  ``(origin - min origin) /
    (max far edge - min origin)``, NULL for a zero divisor; values may exceed 1.
    Identical output rows are kept once.
    """
    joined = salted_join(labelled.filter(F.col("label").isNotNull()), extents, "occid",
                         rows_per_task=rows_per_task, max_salts=max_salts, spread_by=["id"])
    return joined.filter(_past_minima()).select("id", "occid", "text", "label", *_scaled_origins()).distinct()


def scale_words(words: DataFrame, extents: DataFrame, key: str, order: str,
                rows_per_task: int = 1_000_000) -> DataFrame:
    """``key, order, text`` and scaled origins of words that need no label, ready for a classifier.

    Keeps words of two or more characters that lie strictly past their sheet's minima and
    whose six scaled values exist.  ``order`` tells the words of one ``key`` apart.
    """
    joined = salted_join(words.filter(char_length(strip_spaces(F.col("text"))) > 1), extents, key,
                         rows_per_task=rows_per_task, spread_by=[order])
    return (joined.filter(_past_minima()).select(key, order, "text", *_scaled_origins())
            .dropna(subset=list(SCALED)))


def training_rows(features: DataFrame) -> DataFrame:
    """Rows whose six scaled features are all within [0, 1], with ``text_len`` in bytes."""
    cond = F.lit(True)
    for c in SCALED:
        cond = cond & F.col(c).between(0, 1)
    return (features.filter(F.coalesce(cond, F.lit(False)))
            .select("id", "occid",
                    byte_length(strip_spaces(F.col("text"))).cast("int").alias("text_len"),
                    "label", *SCALED, "text"))
