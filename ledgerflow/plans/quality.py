"""Quality tests of landing deliveries: how many rows of each landing day break each rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date, parse_timestamp
from ledgerflow.operators.cleaning import AMOUNT_CAP, REQUIRED_FIELDS, amount_in_range

RULES = ("missing_field", "bad_time", "bad_amount", "repeated_id", "unknown_type", "unknown_customer", "unknown_merchant")


def landing_date():
    """The yyyyMMdd in a landing file's name."""
    return F.try_to_date(F.regexp_extract("source_file", r"(\d{8})", 1), "yyyyMMdd")


def quality_by_landing_day(feed: DataFrame, known: dict[str, DataFrame], max_share: float = 0.01, cap: float = AMOUNT_CAP) -> DataFrame:
    """One row for each landing date and rule: the day's rows, those that fail, and whether few enough do.

    ``known`` maps the rules on unknown values to a one-column table of the values that exist; the column
    has the feed's name for it. Ids and values are counted by day before they are shuffled, so neither a
    repeated id nor a busy customer gathers its rows in one task.
    """
    day = landing_date().alias("landing_date")
    unreadable = (F.col("transaction_date").isNotNull() & parse_date("transaction_date").isNull()) | (
        F.col("transaction_timestamp").isNotNull() & parse_timestamp("transaction_timestamp").isNull())
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_FIELDS])
    rows = feed.groupBy(day).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(missing).alias("missing_field"), F.count_if(unreadable).alias("bad_time"),
        F.count_if(F.col("amount").isNotNull() & ~amount_in_range(cap)).alias("bad_amount"),
    )
    ids = feed.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id", day).agg(F.count(F.lit(1)).alias("_n"))
    ids = ids.groupBy("transaction_id").agg(F.sum("_n").alias("_all"), F.collect_list(F.struct("landing_date", "_n")).alias("_days"))
    parts = [rows, ids.filter("_all > 1").select(F.inline("_days")).groupBy("landing_date").agg(F.sum("_n").alias("repeated_id"))]
    for rule, values in known.items():
        column = values.columns[0]
        counted = feed.filter(F.col(column).isNotNull()).groupBy(column, day).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counted.join(values, column, "left_anti").groupBy("landing_date").agg(F.sum("_n").alias(rule)))
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("landing_date").agg(
        F.sum("records").alias("records"),
        F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.sum(r), F.lit(0)).alias("failures")) for r in RULES if r in known or r in RULES[:4]]).alias("_rules"),
    )
    return totals.select("landing_date", "records", F.inline("_rules")).select(
        "landing_date", "rule", "records", "failures", (F.col("failures") <= max_share * F.col("records")).alias("passed"))
