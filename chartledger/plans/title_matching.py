"""Finding the work of a text typed by hand, by nearly equal artist and title.

Texts within a distance of two edits share most of their pairs of neighbouring
characters: each edit destroys two pairs at most. So of the five rarest pairs
of either text, at least one is among the five rarest of the other, and only
texts that meet under such a pair are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.config import APP, DE
from chartledger.operators.filters import matched_work
from chartledger.operators.joins import small
from chartledger.sources.warehouse import Warehouse

#: Most characters to insert, delete or replace.
DISTANCE = 2


def typed_form(artist: str = "artist", title: str = "title") -> F.Column:
    """Artist and title in lower case with single blanks; null if either is missing."""
    clean = lambda c: F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    return F.when((clean(artist) != "") & (clean(title) != ""), F.concat_ws(" ", clean(artist), clean(title)))


def catalogue_texts(wh: Warehouse) -> DataFrame:
    """(text, work_id) of all matched German works."""
    articles = wh.articles.where((F.col("country_id") == DE) & (F.col("app_id") == APP) & matched_work())
    return articles.select(typed_form().alias("text"), "work_id").where("text is not null").distinct()


def pairs(text: str) -> F.Column:
    """Neighbouring characters with their number among equal ones, the ends marked; short texts have one more in common.

    Two texts of up to ``DISTANCE`` + 3 characters can be near without a common pair.
    """
    marked = F.concat(F.lit("\x02"), F.col(text), F.lit("\x03"))
    all_ = F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda k: F.substring(marked, k, F.lit(2)))
    numbered = F.transform(all_, lambda pair, k: F.concat(pair, F.size(F.filter(F.slice(all_, 1, k + 1), lambda x: x == pair)).cast("string")))
    return F.when(F.length(text) <= DISTANCE + 3, F.array_append(numbered, F.lit(""))).otherwise(numbered)


def rarest_pairs(texts: DataFrame, text: str, counts: DataFrame) -> DataFrame:
    """Each text with its ``2 * DISTANCE + 1`` rarest pairs, and the mark of short texts."""
    each = texts.select(text, F.explode(pairs(text)).alias("pair")).join(small(counts), "pair", "left")
    rare = F.array_sort(F.collect_list(F.when(F.col("pair") != "", F.struct(F.coalesce("n", F.lit(0)), "pair"))))
    short = F.array_compact(F.array(F.max(F.when(F.col("pair") == "", ""))))
    first = each.groupBy(text).agg(F.concat(F.slice(rare, 1, 2 * DISTANCE + 1).getField("pair"), short).alias("keys"))
    return first.select(text, F.explode("keys").alias("pair"))


def match_texts(typed: DataFrame, texts: DataFrame) -> DataFrame:
    """For each different ``typed_text`` the works of ``texts`` (text, work_id) at the smallest distance.

    Without a work within ``DISTANCE`` there is one row with null ``work_id``.
    """
    typed = typed.select("typed_text").where("typed_text is not null").distinct()
    known = texts.select("text").distinct()
    counts = known.select(F.explode(pairs("text")).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    met = rarest_pairs(typed, "typed_text", counts).join(rarest_pairs(known, "text", counts), "pair").select("typed_text", "text").distinct()
    near = met.withColumn("distance", F.levenshtein("typed_text", "text", DISTANCE)).where("distance >= 0")
    works = near.join(texts, "text").groupBy("typed_text", "work_id").agg(F.min("distance").alias("distance"))
    own = Window.partitionBy("typed_text")
    best = works.withColumn("least", F.min("distance").over(own)).where("distance = least").withColumn("candidates", F.count(F.lit(1)).over(own).cast("int"))
    return typed.join(best, "typed_text", "left").select("typed_text", "work_id", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"))
