"""Judges URLs by host-and-path rules, found through hashes of the URL's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table

#: The production rules: host, path and verdict.
RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _hashed(expressions: DataFrame) -> DataFrame:
    """Add the full digest of ``expression`` and its first 32 bits."""
    digest = expressions.withColumn("digest", F.sha2("expression", 256))
    return digest.withColumn("short", F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``, which has a ``url``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule wins; of two alike, ``block``.  A URL
    that no rule fits has a null ``rule`` and the verdict ``default``, as have
    null URLs and those without ``://``.  Rules with a null in any column are
    ignored.  Input columns with the names of the results are replaced.

    Each distinct host and path is expanded into its host suffixes joined to
    its path prefixes.  Only suffixes with as many labels and prefixes as long
    as some rule has can match, so no others are made; these two lists of
    small numbers are all that the driver holds.
    """
    rules = rules.select("host", "path", "verdict").where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = (F.array(*[F.lit(int(n)) for n in sorted(ns)]).cast("array<int>") for ns in shape)
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    urls = urls.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    places = urls.select("host", "path").where("host <> ''").distinct()
    names = F.split("host", r"\.")
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(names)),
                           lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = places.select("host", "path", F.explode(suffixes).alias("suffix"))
    expanded = expanded.select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
    expanded = expanded.select("host", "path", F.concat("suffix", "prefix").alias("expression"))

    rule = F.concat("host", "path")
    listed = _hashed(rules.groupBy(rule.alias("expression")).agg(F.max("verdict").alias("verdict")))
    listed = listed.select("short", F.col("digest").alias("rule_digest"), F.col("expression").alias("rule"), "verdict")
    fitting = _hashed(expanded).join(listed, "short").where("digest = rule_digest")
    judged = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return urls.join(judged, ["host", "path"], "left").select(
        *own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crawled page with the rule that its URL meets and the verdict."""
    pages = source_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(RULES_SQL)).drop("url")
