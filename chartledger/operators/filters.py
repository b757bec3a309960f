"""Row filters on facts, catalogue and retailer panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.config import EXCLUDED_SOURCE
from chartledger.functions.cleaning import blank_to_null


def not_excluded_source(source: str = EXCLUDED_SOURCE) -> Column:
    """The article's source is not excluded; null and empty sources pass."""
    return ~F.col("source").eqNullSafe(source)


def matched_work() -> Column:
    """The article belongs to a matched work (work id set and not ``0``)."""
    w = blank_to_null("work_id")
    return w.isNotNull() & (w != "0")


def short_archive_no(max_len: int = 12) -> Column:
    """Archive number present and shorter than ``max_len`` characters."""
    a = blank_to_null("archive_no")
    return a.isNotNull() & (F.length(a) < max_len)


def catalog_filter(
    country=None,
    app: int | None = 12,
    feeds=None,
    runs=None,
    carriers=None,
    exclude_source: bool = True,
    music_only: bool = False,
    matched: bool = False,
    archive_max: int | None = None,
    main_formats=None,
    compilation: int | None = None,
    media=None,
    genre_groups=None,
    genre_codes_excluded=None,
) -> Column:
    """Eligibility of catalogue rows, as one predicate."""
    cond = F.lit(True)
    if country is not None:
        countries = country if isinstance(country, (list, tuple, set)) else [country]
        cond = cond & F.col("country_id").isin(list(countries))
    if app is not None:
        cond = cond & (F.col("app_id") == app)
    for name, values in (
        ("feed", feeds),
        ("run", runs),
        ("carrier", carriers),
        ("main_format", main_formats),
        ("media", media),
        ("genre_group", genre_groups),
    ):
        if values is not None:
            cond = cond & F.col(name).isin(list(values))
    if exclude_source:
        cond = cond & not_excluded_source()
    if music_only:
        cond = cond & (F.col("is_non_music") == 0)
    if matched:
        cond = cond & matched_work()
    if archive_max is not None:
        cond = cond & short_archive_no(archive_max)
    if compilation is not None:
        cond = cond & (F.col("is_compilation") == compilation)
    if genre_codes_excluded is not None:
        cond = cond & ~F.col("genre_code").isin(list(genre_codes_excluded))
    return cond


def exclude_articles(df: DataFrame, blocklist: DataFrame, key: str = "article_id") -> DataFrame:
    """Remove listed articles (the blocklist is a small fixed table)."""
    from chartledger.operators.joins import small

    return df.join(small(blocklist.select(F.col("article_id").alias(key)).distinct()), key, "left_anti")


def retailer_panel(retailers: DataFrame, excluded=None, country=None, app: int | None = 12) -> DataFrame:
    """Retailer keys allowed by the panel test.

    With ``excluded`` set, the panel group must be known and outside it;
    without it every panel retailer passes.
    """
    cond = F.lit(True)
    if country is not None:
        countries = country if isinstance(country, (list, tuple, set)) else [country]
        cond = cond & F.col("country_id").isin(list(countries))
    if app is not None:
        cond = cond & (F.col("app_id") == app)
    if excluded is not None:
        cond = cond & F.col("panel_group").isNotNull() & ~F.col("panel_group").isin(list(excluded))
    return retailers.where(cond).select("country_id", "app_id", "retailer_id")
