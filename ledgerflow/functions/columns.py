"""Column expressions shared by the cleaning, enrichment and reporting steps.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts the feed promises for its date and time columns.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; any other text, or an impossible date, gives NULL."""
    t = col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(text: str | Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC wall time; anything else gives NULL.

    The offset is appended to the text so that the result does not depend on the
    session's time zone.
    """
    t = col(text)
    return F.when(
        t.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")),
    )


def to_money(amount: str | Column) -> Column:
    """A double amount as DECIMAL(15,2), rounded half-up on its decimal text (0.004 -> 0.00)."""
    return col(amount).try_cast("decimal(15,2)")


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator rounded half-up to ``scale`` decimals, exactly.

    Both sides must be non-negative whole numbers (counts or cents). Integer division keeps
    the rounding exact where a division in floating point or a rounded decimal could not.
    NULL when the denominator is zero or NULL.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    factor = 10**scale
    num = n * (2 * factor) + d
    den = d * 2
    units = F.call_function("div", num, den)
    return F.when(d > 0, units.cast("decimal(38,0)") / F.lit(factor))


def mean_to_cents(total: str | Column, count: str | Column) -> Column:
    """The mean of a non-negative DECIMAL(.,2) total over ``count`` rows, half-up to cents."""
    cents = (col(total) * 100).cast("decimal(38,0)")
    return half_up_ratio(cents, count, 0) / 100


def mean_double(total: str | Column, count: str | Column) -> Column:
    """Arithmetic mean as a double: the total as double divided by the count; NULL on no rows."""
    c = col(count)
    return F.when(c > 0, col(total).cast("double") / c.cast("double"))


def pct_half_up(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """100 * part / whole, rounded half-up to ``scale`` decimals, as DECIMAL(7, scale)."""
    return half_up_ratio(col(part) * 100, whole, scale).cast(f"decimal(7,{scale})")


def amount_band(amount: str | Column) -> Column:
    """Size class of an amount: MICRO < 10 <= SMALL < 100 <= MEDIUM < 1,000 <= LARGE < 10,000."""
    a = col(amount)
    return (
        F.when(a < 10, "MICRO")
        .when(a < 100, "SMALL")
        .when(a < 1000, "MEDIUM")
        .when(a < 10000, "LARGE")
        .otherwise("VERY_LARGE")
    )


def part_of_day(hour: str | Column) -> Column:
    """MORNING 6-11, AFTERNOON 12-17, EVENING 18-21, else NIGHT (NULL hours included)."""
    h = col(hour)
    return (
        F.when(h.between(6, 11), "MORNING")
        .when(h.between(12, 17), "AFTERNOON")
        .when(h.between(18, 21), "EVENING")
        .otherwise("NIGHT")
    )


def part_of_day_rank(label: str | Column) -> Column:
    """Sort rank of the parts of the day in clock order."""
    t = col(label)
    return F.when(t == "MORNING", 1).when(t == "AFTERNOON", 2).when(t == "EVENING", 3).when(t == "NIGHT", 4).otherwise(5)


def risk_reason(is_fraudulent: str | Column, amount: str | Column, daily_count: str | Column) -> Column:
    """Why a high-risk row needs review; the first rule that holds wins."""
    return (
        F.when(col(is_fraudulent), "Confirmed Fraud")
        .when(col(amount) > 10000, "High Amount")
        .when(col(daily_count) > 20, "High Frequency")
        .otherwise("Other Risk")
    )


def as_date_literal(value) -> Column:
    """A date parameter as a literal column; accepts a date, an ISO text or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp_literal(value) -> Column:
    """A timestamp parameter as a UTC literal; accepts a datetime, an ISO text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def on_or_after(date_col: str | Column, as_of, days: int) -> Column:
    """Look-back window: dates on or after ``as_of`` minus ``days`` days, with no upper bound."""
    return col(date_col) >= F.date_sub(as_date_literal(as_of), days)


def job_id(run_at) -> Column:
    """Lineage id of a run: ``ETL_`` and the run time as yyyyMMdd_HHmmss."""
    return F.concat(F.lit("ETL_"), F.date_format(as_timestamp_literal(run_at), "yyyyMMdd_HHmmss"))
