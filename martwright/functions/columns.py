"""Scalar and aggregate column expressions of the report.

Money stays decimal from the scan to the report. Rounding is half away from zero, as a database
stores a numeric value, and the mean is computed in whole cents so that it stays exact however
many orders a group holds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.schemas import AVG_MONEY

# Order statuses the report counts one by one, compared exactly.
KNOWN_STATUSES = ("created", "in progress", "delivery", "done")
PLATFORM_RATE = Decimal("0.1")


def month_label(date: Column | str) -> Column:
    """The month of a date as ``yyyy-MM`` with a zero-padded month."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def duration_days(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier, null when either is."""
    return F.datediff(_col(end), _col(start))


def apply_rate(amount: Column, rate: Decimal = PLATFORM_RATE) -> Column:
    """Exact decimal multiplication; a Python float would turn the result into a double."""
    return amount * F.lit(rate)


def platform_revenue(total: Column, rate: Decimal = PLATFORM_RATE) -> Column:
    """The platform's share of a total, rounded once, half away from zero, to a whole number."""
    return F.round(apply_rate(total, rate), 0).cast("long")


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, computed on whole cents.

    Decimal division in Spark rounds at scale 6 first, which could move a value that lies just
    below a half cent onto it in groups of more than 10,000 orders. Integer division on cents,
    ``(2 * |cents| + n) div (2 * n)``, is exact for any group size.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(cents) * F.lit(2) + n
    denominator = n * F.lit(2)
    # Floor division of non-negative integers via the exact remainder.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / F.lit(100)).cast(AVG_MONEY))


def status_count(status: Column, value: str) -> Column:
    """Orders whose status equals ``value`` exactly; zero when none."""
    return F.count_if(status == F.lit(value))


def age_band(birthday: Column, on: Column) -> Column:
    """Age in whole years on a date, in marketing bands; ``unknown`` without a birthday."""
    years = whole_years(birthday, on)
    return (
        F.when(birthday.isNull(), F.lit("unknown"))
        .when(years < 25, F.lit("<25"))
        .when(years < 35, F.lit("25-34"))
        .when(years < 45, F.lit("35-44"))
        .when(years < 55, F.lit("45-54"))
        .when(years < 65, F.lit("55-64"))
        .otherwise(F.lit("65+"))
    )


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end``: a year counts once its anniversary is reached."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def months_between_periods(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one ``yyyy-MM`` label to another."""

    def index(label: Column) -> Column:
        return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")

    return index(later) - index(earlier)


def date_literal(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: dt.datetime) -> Column:
    """A time without zone, exactly as given.

    ``F.lit`` of a datetime would first read it in the Python process's zone and then show it in the
    session's, which shifts it where the two differ.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros(stamp: Column | str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    t = _col(stamp)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
