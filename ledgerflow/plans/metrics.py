"""Monitoring figures over the fact: headline KPIs, breakdowns and approximate variants.

The headline KPIs are one conditional aggregate, a single scan, instead of one query per
figure. The approximate variants swap exact distinct counts and percentiles for sketches
(HyperLogLog++ and Greenwald-Khanna), whose per-group state has a fixed size and merges
map-side, for facts too large for exact answers.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_timestamp_literal, mean_double, mean_to_cents


def _completed():
    return F.col("status") == "COMPLETED"


# Relative standard error of the approximate distinct counts.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _kpi_columns(fact: DataFrame, customers, merchants) -> DataFrame:
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.when(_completed(), F.col("amount"))).alias("_completed_total"),
        F.count_if(_completed()).alias("_completed_rows"),
        F.count_if(F.col("is_fraudulent")).alias("fraud_count"),
        F.count_if(F.col("is_high_risk")).alias("high_risk_count"),
        F.max("transaction_timestamp").alias("latest_transaction"),
        F.min("transaction_timestamp").alias("oldest_transaction"),
        customers.alias("unique_customers"),
        merchants.alias("unique_merchants"),
    )
    return agg.select(
        F.col("total_transactions").cast("long"),
        F.col("_completed_total").cast("decimal(15,2)").alias("total_amount"),
        mean_to_cents("_completed_total", "_completed_rows").cast("decimal(10,2)").alias("avg_amount"),
        F.col("fraud_count").cast("long"),
        F.col("high_risk_count").cast("long"),
        "latest_transaction",
        "oldest_transaction",
        F.col("unique_customers").cast("long"),
        F.col("unique_merchants").cast("long"),
    )


def transaction_kpis(fact: DataFrame) -> DataFrame:
    """One row: completed value and mean, row, fraud and high-risk counts, time range and
    exact distinct customers and merchants ('UNKNOWN' counts as one merchant)."""
    return _kpi_columns(fact, F.countDistinct("customer_id"), F.countDistinct("merchant_id"))


def kpis_approx(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The KPI row with HyperLogLog distinct counts; every other figure is exact."""
    return _kpi_columns(
        fact, F.approx_count_distinct("customer_id", rsd), F.approx_count_distinct("merchant_id", rsd)
    )


def volume_by_status(fact: DataFrame) -> DataFrame:
    """Row count and value per status, count descending."""
    return (
        fact.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
        .orderBy(F.col("count").desc(), "status")
    )


def volume_by_type(fact: DataFrame) -> DataFrame:
    """Row count and mean amount (half-up to cents) per transaction type, count descending."""
    agg = fact.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("_total"))
    return agg.select(
        "transaction_type", "count", mean_to_cents("_total", "count").cast("decimal(10,2)").alias("avg_amount")
    ).orderBy(F.col("count").desc(), "transaction_type")


def recent_daily_volume(fact: DataFrame, n: int = 7) -> DataFrame:
    """Count and value of the ``n`` latest business dates that have rows, newest first."""
    return (
        fact.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast("decimal(25,2)").alias("total"))
        .orderBy(F.col("transaction_date").desc())
        .limit(n)
    )


def latency_percentiles_approx(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact row count and sketched median, 95th and 99th percentile latency per type.

    Each percentile is a value that occurs in the group, within about 1/accuracy of the
    group's size in rank.
    """
    agg = fact.filter(F.col("processing_time_ms").isNotNull()).groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("processing_time_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "transaction_type",
        F.col("row_count").cast("long"),
        F.col("_p")[0].cast("int").alias("p50_ms"),
        F.col("_p")[1].cast("int").alias("p95_ms"),
        F.col("_p")[2].cast("int").alias("p99_ms"),
    )


def daily_active_customers_approx(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per business date: exact row count and a HyperLogLog count of distinct customers."""
    agg = fact.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct("customer_id", rsd).alias("_active"),
    )
    return agg.select(
        "transaction_date",
        F.col("transaction_count").cast("long"),
        F.greatest(F.col("_active"), F.lit(1)).cast("long").alias("active_customers"),
    ).orderBy("transaction_date")


def service_alerts(fact: DataFrame, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Per business date and channel: fraud share, failed share and mean latency against the ``days`` before.

    ``baseline`` takes the earlier days' rows together, not their daily figures. An alert needs more than
    ``factor`` times the baseline. The windows run over daily totals, never over transactions.
    """
    latency = F.col("processing_time_ms")
    daily = fact.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date", "channel").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("is_fraudulent").alias("_fraud"), F.count_if(F.col("status") == "FAILED").alias("_failed"),
        F.sum(latency).alias("_latency"), F.count(latency).alias("_timed"),
    )
    figures = [("FRAUD", "_fraud", "_rows"), ("FAILED", "_failed", "_rows"), ("SLOW", "_latency", "_timed")]
    each = F.array(*[F.struct(F.lit(name).alias("alert_type"), F.col(part).alias("part"), F.col(whole).alias("whole")) for name, part, whole in figures])
    rows = daily.select("transaction_date", "channel", F.inline(each))
    before = Window.partitionBy("channel", "alert_type").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    rows = rows.select(
        "transaction_date", "channel", "alert_type", mean_double("part", "whole").alias("observed"),
        mean_double(F.sum("part").over(before), F.sum("whole").over(before)).alias("baseline"),
    )
    return rows.withColumn("is_alert", F.coalesce(F.col("observed") > factor * F.col("baseline"), F.lit(False)))


def append_alerts(found: DataFrame, path: str) -> None:
    """Add the alerts among ``found`` to the stored ones at ``path``, leaving out those already there."""
    spark, keys = found.sparkSession, ["transaction_date", "channel", "alert_type"]
    alerts = found.filter("is_alert")
    try:
        stored = spark.read.schema(found.schema).parquet(path).select(*[F.col(k).alias(f"_{k}") for k in keys])
        alerts = alerts.join(stored, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    alerts.write.mode("append").parquet(path)


def metrics_snapshot(fact: DataFrame, storage: DataFrame, now) -> DataFrame:
    """The monitoring dashboard's figures at ``now`` as one nested record.

    ``transactions`` is the headline KPI row; ``by_status``, ``by_type``, ``recent_days``
    and ``tables`` hold the breakdowns, the latest business dates and ``storage`` (rows of
    :func:`ledgerflow.operators.storage.table_storage_stats`) as arrays in a fixed order.
    Each part is a small aggregate over categorical keys, folded into one row, so the record
    can be written as one JSON document and diffed between runs.
    """
    def folded(df: DataFrame, name: str, first: str, descending: bool = False) -> DataFrame:
        # The sort key leads each struct, so sort_array orders the array by it.
        rest = [c for c in df.columns if c != first]
        return df.agg(F.sort_array(F.collect_list(F.struct(first, *rest)), asc=not descending).alias(name))

    kpis = transaction_kpis(fact).select(F.struct("*").alias("transactions"))
    parts = [
        folded(volume_by_status(fact), "by_status", "status"),
        folded(volume_by_type(fact), "by_type", "transaction_type"),
        folded(recent_daily_volume(fact), "recent_days", "transaction_date", descending=True),
        folded(storage, "tables", "table_name"),
    ]
    out = kpis
    for part in parts:
        out = out.crossJoin(part)
    return out.select(as_timestamp_literal(now).alias("snapshot_time"), "*")
