"""Judge URLs by many pattern rules without trying every rule on every URL.

Each rule is indexed under one literal token of its pattern, the one that the
fewest URLs contain.  The tokens of a URL fetch the rules indexed under them, and
only those rules' regular expressions run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.sources.stages import StageWriter

TOKEN = "[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A pattern on ``host + path``, the whole tokens any match contains, and what it decides."""
    name: str
    pattern: str
    literals: tuple[str, ...]
    verdict: str
    priority: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start with ``path``.

    Of several site rules that fit, the longest decides.
    """
    import re

    inner = re.findall(TOKEN, host)
    # The last word of a path may go on in the URL, unless something else closes it.
    inner += re.findall(f"(?<![A-Za-z0-9]){TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(host + path, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(inner), verdict,
                1000 + len(host + path))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold ``word`` as a whole token; any site rule outweighs it."""
    return Rule(f"*{word}*", rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", (word,), verdict, len(word))


# Words that mark adverts, betting, adult, pharmacy, spam and piracy sites in URLs.
UNWANTED_WORDS = ("ads", "adserver", "adult", "banner", "bets", "betting", "casino", "doubleclick", "escort",
                  "gambling", "hentai", "jackpot", "keygen", "malware", "phishing", "pills", "poker", "porn", "porno",
                  "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
GENERAL_RULES = tuple(word_rule(w) for w in UNWANTED_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(place: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(place), F.lit(f"({TOKEN})"), F.lit(1)))


def judge(pages: DataFrame, rules: tuple[Rule, ...], stages: StageWriter, url: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    Of all rules whose pattern is found in host and path, the one with the highest
    priority decides (ties: the first name).  Without one, ``rule`` is NULL and
    the verdict is ``otherwise``.  NULL URLs and URLs without ``://`` have an empty
    host and path.  Every row keeps its columns; the new ones get a leading
    underscore where ``pages`` has such columns.  Each distinct host and path is
    judged once.
    """
    host, path, name, verdict, best = fresh(pages, "host", "path", "rule", "verdict", "best")
    host_of, path_of = host_and_path(F.col(url))
    split = pages.withColumns({host: host_of, path: path_of})
    places = split.select(F.concat(host, path).alias("place")).distinct()
    tokens = stages.write(places.select("place", F.explode(_tokens(F.col("place"))).alias("token")), "url-tokens")

    spark = pages.sparkSession
    schema = "name string, pattern string, literals array<string>, verdict string, priority int"
    table = spark.createDataFrame([tuple(r) for r in rules], schema)
    literals = table.select("name", F.explode("literals").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = (literals.join(seen, "token", "left").groupBy("name")
              .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), F.col("token"))).alias("token")))
    index = table.drop("literals").join(rarest, "name")
    found = (tokens.join(index, "token").where(F.expr("regexp_like(place, pattern)"))
             .groupBy("place").agg(F.max_by(F.struct("name", "verdict"), F.struct(
                 F.col("priority"), F.expr("-length(name)"), F.col("name"))).alias(best)))
    found = found.withColumnRenamed("place", f"{best}_place")
    return (split.join(found, F.concat(host, path) == F.col(f"{best}_place"), "left")
            .select(*(split[f"`{c}`"] for c in split.columns), F.col(f"{best}.name").alias(name),
                    F.coalesce(F.col(f"{best}.verdict"), F.lit(otherwise)).alias(verdict)))
