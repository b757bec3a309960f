"""Allowing and blocking URLs by rules on host and path.

A rule such as `example.com/en/` fits its host, all subdomains, and all paths
that start with its path. Each URL is expanded into the suffixes of its host
and the folders of its path, no deeper than those of any rule, and these are
joined to the rules' hosts and folders on the first bytes of their SHA-256
digests. Full digests and the rest of the rule's path confirm a match, and the
longest rule that fits decides. Equal URLs are judged once.

URLs that no rule fits get the default verdict, as do null URLs and those
without `://`, whose host and path are empty. Of rules given twice, a block
wins. Other columns pass through; added ones replace those of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import UPPER, table, whole_rows

#: The rules of the standard filter: verdict, host, path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DEFAULT = "allow"
#: Hexadecimal digits of a digest that the join compares.
SHORT = 8


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """The lower-cased host, and the path up to the query."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def rules_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has columns verdict, host and path.
    """
    digest = lambda host, folder: F.sha2(F.concat(host, folder), 256)
    parts = lambda column, mark: F.size(F.split(column, mark))
    folder = F.substring("path", F.lit(1), F.length("path") - F.length(F.substring_index("path", "/", -1)))
    known = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", digest(F.col("host"), folder).alias("rule_digest"), F.col("path").alias("rule_path"),
        parts("host", r"\.").alias("labels"), parts("path", "/").alias("depth"),
    )
    deepest = known.agg(F.max("labels").alias("labels"), F.max("depth").alias("depth")).first()
    host, path = host_and_path(url)
    urls = pages.select(host.alias("host"), path.alias("path")).distinct()
    first = lambda column, mark, n: F.call_function("substring_index", F.col(column), F.lit(mark), n)
    # The path up to each of its slashes, and before the first.
    slashes = F.sequence(F.lit(0), F.least(parts("path", "/"), F.lit(deepest.depth or 1)) - 1)
    folders = F.transform(slashes, lambda n: F.when(n > 0, F.concat(first("path", "/", n), F.lit("/"))).otherwise(""))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(parts("host", r"\."), F.lit(deepest.labels or 1))), lambda n: first("host", ".", -n))
    digests = F.flatten(F.transform(suffixes, lambda suffix: F.transform(folders, lambda folder: digest(suffix, folder))))
    expanded = urls.select("host", "path", F.explode(digests).alias("digest"))
    short = lambda column: F.substring(column, 1, SHORT)
    matched = expanded.join(known, (short("digest") == short("rule_digest")) & (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = matched.groupBy(F.col("host").alias("best_host"), F.col("path").alias("best_path")).agg(F.max(order).alias("best"))
    rows = whole_rows(pages.drop("host", "path", "rule", "verdict"), host.alias("host"), path.alias("path"))
    return rows.join(best, (F.col("host") == F.col("best_host")) & (F.col("path") == F.col("best_path")), "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which pages may be used, and by which rule?"""
    return judge_urls(table(spark, location, "pages").select("page_id", "url"), rules_table(spark)).drop("url")
