"""Box coordinates from hOCR ``title`` attributes, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four numbers after "bbox " in a title, wherever it stands in the title.
NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
BBOX_PATTERN = r"bbox\s+" + r"\s+".join([NUMBER] * 4)


def bbox_columns(title: Column, prefix: str = "") -> list[Column]:
    """``x0, y0, x1, y1`` as doubles; NULL when the title has no four-number box."""
    names = ("x0", "y0", "x1", "y1")
    return [F.when(title.rlike(BBOX_PATTERN),
                   F.regexp_extract(title, BBOX_PATTERN, i + 1).cast("double")).alias(prefix + n)
            for i, n in enumerate(names)]


def with_bbox(df, title_col: str, prefix: str = ""):
    """Add box columns parsed from ``title_col``."""
    return df.select("*", *bbox_columns(F.col(title_col), prefix))
