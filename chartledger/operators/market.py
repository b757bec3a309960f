"""Sales as every market reports them: known articles and retailers, repeats once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.config import APP, DE, PANEL_EXCLUDED_B
from chartledger.operators.filters import catalog_filter
from chartledger.operators.joins import with_articles, with_retailers
from chartledger.sources.warehouse import Warehouse, distinct_facts, scan_sales


def reporting_retailers(retailers: DataFrame) -> DataFrame:
    """The German panel, and every retailer of the other markets."""
    in_panel = F.col("panel_group").isNotNull() & ~F.col("panel_group").isin(list(PANEL_EXCLUDED_B))
    return retailers.where((F.col("app_id") == APP) & ((F.col("country_id") != DE) | in_panel))


def market_facts(wh: Warehouse, grain: str, channels=None, article_columns=(), retailer_columns=(), catalogue=None) -> DataFrame:
    """Fact rows with catalogue and retailer columns; repeats are still there.

    ``catalogue`` is a condition on articles; by default music from any source
    that is not excluded.
    """
    articles = wh.articles.where(catalog_filter(None, APP, music_only=True) if catalogue is None else catalogue)
    facts = with_articles(scan_sales(wh, grain, channels=channels), articles, article_columns)
    return with_retailers(facts, reporting_retailers(wh.retailers), retailer_columns)


def market_sales(wh: Warehouse, grain: str, *args, **more) -> DataFrame:
    """``market_facts`` with identical rows once and missing units and revenue as 0."""
    return distinct_facts(market_facts(wh, grain, *args, **more)).fillna(0, ["units", "revenue"])
