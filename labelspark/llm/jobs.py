"""The operators of this package applied to whole tables.

Each job takes a session and a folder with ``documents``, ``labels``, ``pages`` and
``embeddings`` as Parquet and returns one compact row per document, page, vector or
piece: ids, decisions and digests instead of texts.  The operators' own modules
return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.llm import (line_dedup, main_text, mixing, neighbours, packing, passages, simhash, token_counts,
                            toxicity, url_filter, vector_dedup)
from labelspark.llm.frames import start
from labelspark.sources.tables import table_path

TOXIC_FROM = 0.3
TOKEN_LIMIT = 2048
TOKENIZER = "word_bpe_49k.json"
# Whole domains and parts of them that are let in or kept out, whatever their URLs contain.
SITE_RULES = (url_filter.site_rule("net", "/", "block"), url_filter.site_rule("example.net", "/en/", "allow"),
              url_filter.site_rule("example.com", "/de/", "block"), url_filter.site_rule("org", "/fr/", "allow"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document keeps when lines found in three or more documents stay in the last one only."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"),
                                          start(spark, "line-dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "text", "source"),
                               start(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), start(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), "vec_id % 100 = 0",
                                         start(spark, "neighbours"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2,048 tokens."""
    start(spark, "packing")
    return packing.pack(_table(spark, root, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicates(_table(spark, root, "embeddings"), start(spark, "vector-dedup"))


def scored_toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with a toxicity ``score``, by a grammar learned from the labels that are not held out."""
    grammar = toxicity.learn(_table(spark, root, "documents"), _table(spark, root, "labels"),
                             start(spark, "toxicity"), ~_held_out(F.col("doc_id")))
    return toxicity.score(docs, grammar)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out."""
    scored = scored_toxicity(spark, _table(spark, root, "documents").select("doc_id", "text"), root)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents repeat from earlier ones, as word ranges in both."""
    return passages.repeated_passages(_table(spark, root, "documents"), start(spark, "passages"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    start(spark, "main-text")
    return main_text.extract(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is let in, by rules for sites and else by unwanted words in it."""
    judged = url_filter.judge(_table(spark, root, "pages").select("page_id", "url"),
                              SITE_RULES + url_filter.GENERAL_RULES, start(spark, "url-filter"))
    site = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("matched"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    start(spark, "token-counts")
    counted = token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), tokenizer_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
