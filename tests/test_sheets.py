"""Jobs that read sheets and check records, against plain Python over the same tables."""

import os

import pytest
from labelspark.plans import ingest
from labelspark.sources.tables import read_table, table_path


def rows(df):
    return [r.asDict() for r in df.collect()]


def scaled(word, extent):
    """The six scaled origins of a word, or None where it is not past the extent's minima."""
    values = []
    for level in ("area", "line", "word"):
        for near, far in (("x0", "x1"), ("y0", "y1")):
            low, high = min(e[f"{level}_{near}"] for e in extent), max(e[f"{level}_{far}"] for e in extent)
            if not word[f"{level}_{near}"] > low:
                return None
            values.append((word[f"{level}_{near}"] - low) / (high - low))
    return values


def inside(word):
    return word["x"] > 100 and word["y"] > 100 and len(word["text"].strip(" ")) > 1 and all(
        word[f"{level}_{a}0"] > 10 and word[f"{level}_{a}1"] < word[a] - 10 for level in ("area", "line", "word") for a in "xy")


def test_missing_images(spark, sf0001, tmp_path):
    waiting = {r["occid"]: r["url"] for r in rows(ingest.pending(ingest.work_list(spark, sf0001),
                                                                read_table(spark, sf0001, "hocr_results")))}
    held = {r["path"].rsplit("/", 1)[-1] for r in rows(read_table(spark, sf0001, "image_files").select("path"))}
    found = rows(ingest.fetch_missing_images(spark, sf0001, f"{tmp_path}/held"))
    assert len(found) == len({r["occid"] for r in found})
    assert {r["occid"]: r["url"] for r in found} == {
        occid: url for occid, url in waiting.items() if url is None or url.rsplit("/", 1)[-1] not in held}
    assert all((r["length"] is None) == bool(r["error"]) for r in found)
