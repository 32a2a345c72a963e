"""The nightly report batch: the eighteen analytical reports over the published tables.

Reports read the stored fact and customer summary. Look-back reports first restrict the
fact with a predicate on its year/month/day partition columns, so their scans open only the
folders of the look-back window; the report's own date filter then applies as usual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import reports

# name -> (report, look-back days or None, input table)
NIGHTLY_REPORTS = {
    "daily_volume_trend": (lambda f, c: reports.daily_volume_trend(f, c.as_of), 30, "fact"),
    "hourly_pattern": (lambda f, c: reports.hourly_pattern(f, c.as_of), 7, "fact"),
    "top_customers": (lambda f, c: reports.top_customers(f), None, "fact"),
    "customer_segments": (lambda f, c: reports.customer_segments(f), None, "fact"),
    "top_merchants": (lambda f, c: reports.top_merchants(f), None, "fact"),
    "category_performance": (lambda f, c: reports.category_performance(f), None, "fact"),
    "fraud_by_type": (lambda f, c: reports.fraud_by_type(f), None, "fact"),
    "high_risk_review": (lambda f, c: reports.high_risk_review(f, c.as_of), 7, "fact"),
    "channel_performance": (lambda f, c: reports.channel_performance(f, c.as_of), 30, "fact"),
    "weekend_vs_weekday": (lambda f, c: reports.weekend_vs_weekday(f, c.as_of), 30, "fact"),
    "time_of_day_profile": (lambda f, c: reports.time_of_day_profile(f, c.as_of), 7, "fact"),
    "card_type_share": (lambda f, c: reports.card_type_share(f, c.as_of), 30, "fact"),
    "country_volume": (lambda f, c: reports.country_volume(f), None, "fact"),
    "monthly_active_customers": (lambda f, c: reports.monthly_active_customers(f), None, "fact"),
    "processing_latency": (lambda f, c: reports.processing_latency(f), None, "fact"),
    "last_hour_activity": (lambda f, c: reports.last_hour_activity(f, c.now), None, "fact"),
    "latest_transactions": (lambda f, c: reports.latest_transactions(f), None, "fact"),
    "top_customers_from_summary": (lambda s, c: reports.top_customers_from_summary(s, c.as_of), 30, "summary"),
}


def prune_to_window(table: DataFrame, as_of, days: int, partition_by) -> DataFrame:
    """Keep the partitions that can hold dates on or after ``as_of`` minus ``days``.

    ``partition_by`` is (year, month, day) or (year, month). The predicate uses only those
    partition columns, so Spark skips the other folders; it keeps a superset of the rows
    the report's own date filter keeps.
    """
    start = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))) - dt.timedelta(days=days)
    if tuple(partition_by) == ("year", "month", "day"):
        return table.filter(F.make_date("year", "month", "day") >= F.lit(start))
    if tuple(partition_by) == ("year", "month"):
        return table.filter(F.make_date("year", "month", F.lit(1)) >= F.lit(dt.date(start.year, start.month, 1)))
    return table


def run_nightly(spark: SparkSession, fact: DataFrame, summary: DataFrame, clock, out_root: str) -> DataFrame:
    """Write every report under ``out_root`` and return (report, row_count, location) rows."""
    results = []
    for name, (report, days, source) in NIGHTLY_REPORTS.items():
        table, layout = (fact, ("year", "month", "day")) if source == "fact" else (summary, ("year", "month"))
        if days is not None and clock.as_of is not None:
            table = prune_to_window(table, clock.as_of, days, layout)
        path = f"{out_root}/{name}"
        report(table, clock).coalesce(1).write.mode("overwrite").parquet(path)
        results.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(results, "report string, row_count bigint, location string")
