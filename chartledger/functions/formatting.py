"""Number and fixed-width formatting for delivery files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(x, decimals: int, comma: bool = False) -> Column:
    """A number with a fixed count of decimals, rounded half away from zero.

    No thousands separator; a decimal comma when ``comma`` is set; negative
    numbers keep their ``-``.
    """
    text = F.round(col(x).cast("decimal(38,6)"), decimals).cast(f"decimal(38,{decimals})").cast("string")
    return F.translate(text, ".", ",") if comma else text


class FieldOverflow(ValueError):
    """A value does not fit its fixed-width field."""


def _overflow(value: Column, width: int, name: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"value too long for the {width}-character field {name}: "), value)
    )


def fit_left(x, width: int, name: str, pad: str = " ") -> Column:
    """Left-align in ``width``; a longer value fails the job."""
    v = F.coalesce(col(x), F.lit(""))
    return F.when(F.length(v) > width, _overflow(v, width, name)).otherwise(F.rpad(v, width, pad))


def fit_right(x, width: int, name: str, pad: str = " ") -> Column:
    """Right-align in ``width``; a longer value fails the job."""
    v = F.coalesce(col(x), F.lit(""))
    return F.when(F.length(v) > width, _overflow(v, width, name)).otherwise(F.lpad(v, width, pad))


def cut_right(x, width: int) -> Column:
    """Cut text to ``width`` and right-align it; an empty value keeps its width."""
    v = F.substring(F.coalesce(col(x), F.lit("")), 1, width)
    return F.lpad(v, width, " ")


def overlay_right(x, base: str, name: str) -> Column:
    """Lay ``x`` over the right end of ``base``; a longer value fails the job."""
    v = F.coalesce(col(x), F.lit(""))
    width = len(base)
    kept = F.substring(F.lit(base), F.lit(1), F.lit(width) - F.length(v))
    return F.when(F.length(v) > width, _overflow(v, width, name)).otherwise(F.concat(kept, v))


def quoted(x) -> Column:
    """A double-quoted field; null gives empty quotes."""
    return F.concat(F.lit('"'), F.coalesce(col(x), F.lit("")), F.lit('"'))


def join_fields(sep: str, *fields, trailing: bool = False) -> Column:
    """Join fields with ``sep``; a null field stays an empty field."""
    parts = [F.coalesce(col(f).cast("string"), F.lit("")) for f in fields]
    line = F.concat_ws(sep, *parts)
    return F.concat(line, F.lit(sep)) if trailing else line
