"""Scheduled defaults: which period a job computes when none is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartledger.operators.incremental import latest_period
from chartledger.sources.warehouse import Warehouse


class PeriodNotReady(RuntimeError):
    """The requested period may not be reported yet."""


def newest(wh: Warehouse, grain: str, country=None, feeds=None) -> int:
    p = latest_period(wh.loads, grain, country, feeds)
    if p is None:
        raise PeriodNotReady(f"nothing loaded for grain {grain}, country {country}, feeds {feeds}")
    return int(p)


def run_date(wh: Warehouse) -> dt.date:
    """The warehouse's clock: the day of the newest feed load."""
    row = wh.loads.agg(F.max("loaded_at").alias("t")).first()
    return row.t.date()


def run_moment(wh: Warehouse) -> dt.datetime:
    """The moment of the newest feed load, used as "now" by scheduled jobs."""
    return wh.loads.agg(F.max("loaded_at").alias("t")).first().t


def previous_month_key(day: dt.date) -> int:
    """``YYYYMM`` of the calendar month before ``day`` (January looks at December)."""
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return year * 100 + month
