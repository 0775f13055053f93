"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, then lines that many documents repeat, then near copies.  What is
left is mixed to the target weights of its sources and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.llm import jobs, line_dedup, mixing, packing, simhash
from labelspark.llm.frames import start
from labelspark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return jobs.scored_toxicity(spark, docs, sf_dir).where(F.col("score") < jobs.TOXIC_FROM).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs, start(spark, "line-dedup"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, start(spark, "simhash"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(mixing.mix_sources(docs, start(spark, "source-mix"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their tokens."""
    start(spark, "packing")
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_lines), ("near_duplicates", drop_near_copies),
          ("source_mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``; each result is written and read again."""
    stages, docs = start(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stages.write(stage(spark, docs, sf_dir), name)
    return docs
