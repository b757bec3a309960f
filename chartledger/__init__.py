"""chartledger: music sales and streaming reports on Spark.

The package turns a star schema of sales facts (day, week and month grain),
a product catalogue, a retailer panel, a feed-load log and the published
charts into ranked reports, disclosure-masked deliveries and delivery files.
Every report is a plain function from DataFrames to a DataFrame, built only
from Spark SQL expressions so that Catalyst can prune, push down and plan it.
"""

from chartledger.sources.warehouse import Warehouse, read_warehouse

__all__ = ["Warehouse", "read_warehouse"]
