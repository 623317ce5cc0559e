"""Column -> Column helpers.

Money is kept as exact integer cents until the last step; dollars are a
single division of a cent sum, so results do not depend on the order in
which partial sums are combined across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, independent of any time zone.

    A plain F.lit(datetime) becomes a zoned timestamp interpreted in the
    Python process's zone; going through ISO text keeps the wall-clock value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def cents_to_dollars(c: Column | str) -> Column:
    """Cents (bigint) to dollars (double); NULL stays NULL."""
    return _col(c).cast("double") / F.lit(100.0)


def sum_cents(c: Column | str) -> Column:
    """Exact sum of a cent column (NULL when every value is NULL)."""
    return F.sum(_col(c).cast("long"))


def dollars_from_cent_sum(c: Column | str) -> Column:
    """Aggregate: sum of cents divided once by 100."""
    return cents_to_dollars(sum_cents(c))


def mean_dollars(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL cent values, in dollars."""
    return F.try_divide(sum_cents(c).cast("double"), F.count(_col(c)) * F.lit(100.0))


def on_time(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered at or before the estimate; false (never NULL) otherwise."""
    return F.coalesce(_col(delivered) <= _col(estimated), F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week of a timestamp or date, as a date.

    Pure date arithmetic, so the session time zone never matters.
    """
    d = _col(c).cast("date")
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the day, week (Monday), month, quarter or year of c."""
    d = _col(c).cast("date")
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}; use day, week, month, quarter or year")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of start to the date of end, as bigint."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator rounded half away from zero to `places`.

    Rounds the exact rational value, not its binary approximation:
    floor((2 * 10^p * n + d) / (2 * d)) / 10^p for non-negative n and
    positive d.  NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    scale = float(10**places)
    rounded = F.floor((F.lit(2.0 * scale) * n + d) / (F.lit(2.0) * d)).cast("double") / F.lit(scale)
    return F.when(d > 0, rounded)
