"""Allow and block rules for web pages, found through a blocked Bloom filter.

A rule is a canonical URL: a host and a path prefix.  It fits the host itself
and every subdomain, if the page's path starts with the rule's path; the
longest fitting rule decides.  Every page stands for a few canonical URLs (its
host's suffixes with its path's prefixes).  A blocked Bloom filter of the
listed URLs lets possible hits through, and an exact hash join with the list
removes the false positives, so most pages never reach the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.bloom import possible_matches
from batchrules.llm.common import lower_ascii, read_table

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules (host, path starting with ``/``, verdict) as a DataFrame."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` holds ``host``, ``path`` and ``verdict``.  A page that no rule
    fits is not listed: its rule is NULL and its verdict ``default``.  A URL
    that is NULL or lacks ``://`` has an empty host and path, which no rule
    fits.  Repeated pages each keep their row; if a rule is listed twice with
    different verdicts, ``block`` counts.  Columns of ``pages`` with the names
    of the new ones are replaced.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()) \
        .groupBy(F.concat("host", "path").alias("listed")).agg(F.max("verdict").alias("listed_verdict"))
    # Path prefixes are only as long as some rule's path: distinct lengths are
    # bounded by the longest URL, not by the number of rules.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect())

    urls = pages.select("url").distinct() \
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .where(F.col("host") != "")
    labels = F.split(F.col("host"), r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                 lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = urls.select("url", F.explode(suffixes).alias("suffix"), "path") \
        .select("url", "suffix", F.explode(prefixes).alias("prefix")) \
        .withColumn("listed", F.concat("suffix", "prefix"))

    possible = possible_matches(candidates, "listed", listed)
    # The longest rule wins; of two equally long ones, that of the more specific host.
    best = possible.join(listed, "listed") \
        .groupBy("url").agg(F.max(F.struct(
            F.length("listed").alias("length"), F.length("suffix").alias("host_length"),
            F.col("listed").alias("rule"), F.col("listed_verdict").alias("verdict"))).alias("__best"))
    own = pages.drop("host", "path", "rule", "verdict")
    return own.join(best, "url", "left").select(
        *own.columns, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("__best.rule").alias("rule"),
        F.coalesce(F.col("__best.verdict"), F.lit(default)).alias("verdict"))


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of ``pages`` under the standing rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
