"""URL filtering by host and path rules.

A rule such as ``example.org/es/`` names a host and the beginning of a path.
It fits that host and all its subdomains.  Each URL is expanded into the
host suffixes and path prefixes that a rule could name, the expressions meet
the rules in an equi-join on a short prefix of their digest, and the full
digest confirms each hit.  The longest fitting rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).
    Of several fitting rules the longest (host and path together) wins, then
    the one with more host labels, then ``block``.  URLs that no rule fits get
    ``default`` and a null rule; a null URL or one without ``://`` has an empty
    host and path.  Columns of ``pages`` named like a result are replaced.

    A URL is expanded only into the shapes (number of host labels, length of
    path) that occur among the rules.
    """
    named = rules.select(
        F.concat("host", "path").alias("_rule"), F.col("action").alias("_action"),
        F.size(_labels(F.col("host"))).alias("_labels"), F.length("path").alias("_path_chars"),
    ).where(F.col("_rule").isNotNull())
    shapes = [(row[0], row[1]) for row in named.select("_labels", "_path_chars").distinct().collect()]
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct().select(
        "_url", _labels(host_of(F.col("_url"))).alias("_host"), path_of(F.col("_url")).alias("_path"))
    expressions = [
        F.when((F.size("_host") >= labels) & (F.length("_path") >= chars),
               F.concat(F.array_join(F.slice("_host", -labels, labels), "."), F.substring("_path", 1, chars)))
        for labels, chars in shapes
    ] or [F.lit(None).cast("string")]
    digest = F.sha2(F.col("_expression"), 256)
    expanded = (urls.select("_url", F.explode(F.array_compact(F.array(*expressions))).alias("_expression"))
                .select("_url", digest.alias("_digest"), F.substring(digest, 1, 8).alias("_prefix")))
    digest = F.sha2(F.col("_rule"), 256)
    keyed = named.select("_rule", "_action", "_labels", digest.alias("_rule_digest"),
                         F.substring(digest, 1, 8).alias("_prefix"))
    decided = (expanded.join(keyed, "_prefix").where(F.col("_digest") == F.col("_rule_digest"))
               .groupBy("_url")
               .agg(F.max(F.struct(F.length("_rule"), "_labels", F.col("_action") == "block", "_rule", "_action"))
                    .alias("_best")))
    kept = pages.drop("host", "path", "rule", "verdict")
    return kept.join(decided, kept[url] == decided["_url"], "left").select(
        *[kept[c] for c in kept.columns],
        host_of(kept[url]).alias("host"), path_of(kept[url]).alias("path"),
        F.col("_best._rule").alias("rule"), F.coalesce("_best._action", F.lit(default)).alias("verdict"))
