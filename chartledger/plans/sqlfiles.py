"""Loading the reference SQL files that sit beside the reports."""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def sql_file(name: str, **params) -> str:
    """Read ``<name>.sql`` from this folder and fill its ``{placeholders}``."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return text.format(**params) if params else text


# DuckDB tests that a key names a real period of its grain.
VALID_PERIOD_SQL = {
    "T": "(period_key between 10000101 and 99991231"
         " and try_strptime(cast(period_key as varchar), '%Y%m%d') is not null)",
    "W": "(period_key between 100001 and 999953 and period_key % 100 between 1 and"
         " week(make_date(cast(least(greatest(period_key // 100, 1), 9999) as integer), 12, 28)))",
    "M": "(period_key between 100001 and 999912 and period_key % 100 between 1 and 12)",
}


def newest_sql(grain: str, country: int, feed: str | None = None) -> str:
    """DuckDB scalar subquery: newest real period loaded for a grain, market and feed."""
    feed_cond = f" and feed = '{feed}'" if feed else ""
    return (
        f"(select max(period_key) from loads where grain = '{grain}' and country_id = {country}"
        f" and app_id = 12{feed_cond} and {VALID_PERIOD_SQL[grain]})"
    )


def exact_price_sql(revenue: str = "revenue", units: str = "units") -> str:
    """DuckDB: revenue / units rounded half away from zero to 4 decimals, 0 without units.

    Worked in integers of 1/10000 so that no floating-point step can move a
    tie; both sums have 4 decimals.
    """
    r = f"cast({revenue} * 10000 as hugeint)"
    u = f"cast({units} * 10000 as hugeint)"
    q = f"((2 * abs({r}) * 10000 + abs({u})) // (2 * abs({u})))"
    return (
        f"cast(case when {units} = 0 then 0 else "
        f"cast(sign({r}) * sign({u}) * {q} as decimal(38,0)) * 0.0001 end as decimal(18,4))"
    )
