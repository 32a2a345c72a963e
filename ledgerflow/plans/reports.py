"""Analytical reports over the transaction fact and the customer daily summary.

Each report is a function of the fact (or summary) DataFrame and explicit parameters. Clock
parameters (``as_of``, ``now``) are arguments, never read from the wall clock, so a report
can be replayed. Look-back windows keep dates on or after ``as_of`` minus N days with no
upper bound, so "the last 30 days" spans 31 dates plus any later ones.

Means are returned as doubles computed from the exact decimal sum. Top-k reports sort and
limit in one step, which Spark plans as a per-partition top-k followed by a merge of k rows
per partition, never as a global sort.

The 'UNKNOWN' placeholder that cleaning writes for a missing merchant or card is a value
like any other here: it counts as a merchant, a category and a card type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    as_timestamp_literal,
    mean_double,
    on_or_after,
    part_of_day_rank,
    pct_half_up,
    risk_reason,
)


def _completed():
    return F.col("status") == "COMPLETED"


# Spending bands of the customer segmentation, lowest first: (label, lower bound).
SEGMENTS = [("Low Value", 0), ("Medium Value", 1000), ("High Value", 10000), ("VIP", 50000)]


def _money(c: str = "amount", name: str = "total_amount"):
    return F.sum(c).cast("decimal(25,2)").alias(name)


def daily_volume_trend(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per date of the look-back window: rows, value, mean and active customers; newest first."""
    agg = fact.filter(on_or_after("transaction_date", as_of, days)).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(),
        F.countDistinct("customer_id").alias("active_customers"),
    )
    return agg.select(
        "transaction_date",
        "transaction_count",
        "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        "active_customers",
    ).orderBy(F.col("transaction_date").desc())


def hourly_pattern(fact: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per hour of day over the look-back window: rows and mean amount; NULL hour last."""
    agg = fact.filter(on_or_after("transaction_date", as_of, days)).groupBy("hour").agg(
        F.count(F.lit(1)).alias("transaction_count"), _money()
    )
    return agg.select(
        "hour", "transaction_count", mean_double("total_amount", "transaction_count").alias("avg_amount")
    ).orderBy(F.col("hour").asc_nulls_last())


def top_customers(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest completed spend, with their activity profile."""
    agg = fact.filter(_completed()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(name="total_spent"),
        F.countDistinct("merchant_id").alias("unique_merchants"),
        F.max("transaction_date").alias("last_transaction"),
    )
    return (
        agg.select(
            "customer_id",
            "transaction_count",
            "total_spent",
            mean_double("total_spent", "transaction_count").alias("avg_transaction"),
            "unique_merchants",
            "last_transaction",
        )
        .orderBy(F.col("total_spent").desc(), F.col("customer_id"))
        .limit(n)
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers banded by completed spend; per band the count and mean spend and rows."""
    per_customer = fact.filter(_completed()).groupBy("customer_id").agg(
        F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("n")
    )
    band = F.lit(SEGMENTS[0][0])
    rank = F.lit(len(SEGMENTS))
    for i, (label, lower) in enumerate(SEGMENTS[1:], start=1):
        band = F.when(F.col("spend") >= lower, label).otherwise(band)
        rank = F.when(F.col("spend") >= lower, len(SEGMENTS) - i).otherwise(rank)
    banded = per_customer.withColumns({"customer_segment": band, "_rank": rank})
    agg = banded.groupBy("customer_segment", "_rank").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("spend").alias("_spend"),
        F.sum("n").alias("_rows"),
    )
    return agg.select(
        "customer_segment",
        "customer_count",
        mean_double("_spend", "customer_count").alias("avg_total_spent"),
        mean_double("_rows", "customer_count").alias("avg_transactions"),
        "_rank",
    ).orderBy("_rank").drop("_rank")


def top_merchants(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (name, category) pairs with the largest completed revenue, not grouped by id."""
    agg = fact.filter(_completed() & F.col("merchant_id").isNotNull()).groupBy("merchant_name", "merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(name="total_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return (
        agg.select(
            "merchant_name",
            "merchant_category",
            "transaction_count",
            "total_revenue",
            mean_double("total_revenue", "transaction_count").alias("avg_transaction"),
            "unique_customers",
        )
        .orderBy(F.col("total_revenue").desc(), "merchant_name", "merchant_category")
        .limit(n)
    )


def category_performance(fact: DataFrame) -> DataFrame:
    """Completed revenue, merchants and customers per merchant category; revenue descending."""
    agg = fact.filter(_completed() & F.col("merchant_category").isNotNull()).groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(name="total_revenue"),
        F.countDistinct("merchant_id").alias("merchant_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )
    return agg.select(
        "merchant_category",
        "transaction_count",
        "total_revenue",
        mean_double("total_revenue", "transaction_count").alias("avg_transaction"),
        "merchant_count",
        "customer_count",
    ).orderBy(F.col("total_revenue").desc(), "merchant_category")


def fraud_by_type(fact: DataFrame) -> DataFrame:
    """Fraud count, rate and mean fraudulent amount per transaction type."""
    fraud = F.col("is_fraudulent")
    agg = fact.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).alias("fraud_count"),
        F.sum(F.when(fraud, F.col("amount"))).alias("_fraud_amount"),
    )
    return agg.select(
        "transaction_type",
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        mean_double("_fraud_amount", "fraud_count").alias("avg_fraud_amount"),
    ).orderBy(F.col("fraud_count").desc(), "transaction_type")


def recent_high_risk(fact: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Every high-risk row of the look-back window, largest amount first."""
    return (
        fact.filter(F.col("is_high_risk") & on_or_after("transaction_date", as_of, days))
        .select("transaction_id", "customer_id", "amount", "merchant_name")
        .orderBy(F.col("amount").desc(), "transaction_id")
    )


def high_risk_review(fact: DataFrame, as_of, days: int = 7, n: int = 50) -> DataFrame:
    """The ``n`` largest high-risk rows of the look-back window with the reason to review them."""
    return (
        fact.filter(F.col("is_high_risk") & on_or_after("transaction_date", as_of, days))
        .select(
            "transaction_id",
            "transaction_timestamp",
            "customer_id",
            "amount",
            "transaction_type",
            "merchant_name",
            risk_reason("is_fraudulent", "amount", "daily_transaction_count").alias("risk_reason"),
        )
        .orderBy(F.col("amount").desc(), "transaction_id")
        .limit(n)
    )


def channel_performance(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per channel over the look-back window: volume, value, successes, failures, success rate."""
    agg = fact.filter(on_or_after("transaction_date", as_of, days)).groupBy("channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(),
        F.count_if(_completed()).alias("successful"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return agg.select(
        "channel",
        "transaction_count",
        "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        "successful",
        "failed",
        pct_half_up("successful", "transaction_count").alias("success_rate_pct"),
    ).orderBy(F.col("transaction_count").desc(), "channel")


def weekend_vs_weekday(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Weekend (Saturday, Sunday) against weekday activity over the look-back window."""
    period = F.when(F.col("day_of_week").isin(1, 7), "Weekend").otherwise("Weekday")
    agg = fact.filter(on_or_after("transaction_date", as_of, days)).groupBy(period.alias("period_type")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(),
        F.countDistinct("customer_id").alias("active_customers"),
    )
    return agg.select(
        "period_type",
        "transaction_count",
        "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        "active_customers",
    )


def time_of_day_profile(fact: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per part of day over the look-back window: rows, mean amount, mean latency; clock order."""
    agg = fact.filter(on_or_after("transaction_date", as_of, days)).groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(),
        F.sum("processing_time_ms").alias("_latency"),
        F.count("processing_time_ms").alias("_latency_rows"),
    )
    return agg.select(
        "time_of_day",
        "transaction_count",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        mean_double("_latency", "_latency_rows").alias("avg_processing_ms"),
    ).orderBy(part_of_day_rank("time_of_day"))


def card_type_share(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per card type over the look-back window: volume, value and share of all card rows.

    The share's denominator is a sum over the already aggregated card types, a handful of
    rows, so the window that computes it is cheap.
    """
    agg = (
        fact.filter(on_or_after("transaction_date", as_of, days) & F.col("card_type").isNotNull())
        .groupBy("card_type")
        .agg(F.count(F.lit(1)).alias("transaction_count"), _money())
    )
    everything = Window.partitionBy()
    return agg.select(
        "card_type",
        "transaction_count",
        "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        pct_half_up("transaction_count", F.sum("transaction_count").over(everything)).alias("pct_of_total"),
    ).orderBy(F.col("transaction_count").desc(), "card_type")


def country_volume(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customer countries with the largest transaction value, any status."""
    agg = fact.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money(),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return (
        agg.select(
            "country",
            "transaction_count",
            "total_amount",
            "unique_customers",
            mean_double("total_amount", "transaction_count").alias("avg_transaction"),
        )
        .orderBy(F.col("total_amount").desc(), "country")
        .limit(n)
    )


def monthly_active_customers(fact: DataFrame, n: int = 12) -> DataFrame:
    """Distinct customers with completed activity per month and their running sum.

    The running sum covers every month, including those before the latest ``n``, so a
    returning customer counts once per month. The per-month table has one row per month,
    so its unpartitioned window is small.
    """
    month = F.trunc("transaction_date", "month")
    monthly = (
        fact.filter(_completed() & F.col("transaction_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.select("month", "active_customers", F.sum("active_customers").over(upto).alias("cumulative_customers"))
        .orderBy(F.col("month").desc())
        .limit(n)
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first completed row, and how many are active in each later month.

    Every cohort has a row for each month up to the latest with activity, also where nobody was active. A
    customer's months are gathered in one map-side-combined set, which no number of rows makes long.
    """
    month = F.trunc("transaction_date", "month")
    customers = fact.filter(_completed() & F.col("transaction_date").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(month).alias("_months")
    )
    months = customers.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))

    def since(later: str):
        return (F.year(later) - F.year("cohort_month")) * 12 + F.month(later) - F.month("cohort_month")

    active = months.groupBy("cohort_month", "_month").agg(F.count(F.lit(1)).alias("_active"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(since("_month"), "_active"))).alias("_by_month"), F.max("_month").alias("_last")
    )
    # One row for each cohort, so the window over all of them is small.
    cohorts = cohorts.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    rows = cohorts.select(
        "cohort_month", "_by_month", F.col("_by_month")[0].alias("cohort_size"), F.explode(F.sequence(F.lit(0), since("_last"))).alias("months_since")
    )
    rows = rows.withColumn("active_customers", F.coalesce(F.try_element_at("_by_month", F.col("months_since")), F.lit(0).cast("long")))
    return rows.select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct_half_up("active_customers", "cohort_size").cast("decimal(5,2)").alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def processing_latency(fact: DataFrame, p: float = 0.95) -> DataFrame:
    """Latency statistics per transaction type with the exact, interpolated ``p`` percentile.

    Spark's exact percentile keeps a value-to-count map per group, which stays small for
    millisecond latencies and is merged map-side.
    """
    agg = fact.filter(F.col("processing_time_ms").isNotNull()).groupBy("transaction_type").agg(
        F.sum("processing_time_ms").alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("processing_time_ms").alias("min_processing_ms"),
        F.max("processing_time_ms").alias("max_processing_ms"),
        F.percentile("processing_time_ms", p).alias("p95_processing_ms"),
    )
    return agg.select(
        "transaction_type",
        mean_double("_total", "_rows").alias("avg_processing_ms"),
        F.col("min_processing_ms").cast("int"),
        F.col("max_processing_ms").cast("int"),
        F.col("p95_processing_ms").cast("double"),
    ).orderBy(F.col("avg_processing_ms").desc(), "transaction_type")


def last_hour_activity(fact: DataFrame, now) -> DataFrame:
    """One row for rows stamped at or after ``now`` minus one hour; counts 0 and NULLs when empty."""
    since = as_timestamp_literal(now) - F.expr("INTERVAL 1 HOUR")
    one = F.lit(1)
    agg = fact.filter(F.col("transaction_timestamp") >= since).agg(
        F.count(one).alias("transaction_count"),
        _money(),
        F.sum(F.when(F.col("is_fraudulent"), one).otherwise(0)).alias("fraud_alerts"),
        F.sum(F.when(F.col("status") == "FAILED", one).otherwise(0)).alias("failed_transactions"),
    )
    return agg.select(
        F.col("transaction_count").cast("long"),
        "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"),
        F.col("fraud_alerts").cast("long"),
        F.col("failed_transactions").cast("long"),
    )


def latest_transactions(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows, NULL timestamps first as a relational warehouse sorts them."""
    return (
        fact.select(
            "transaction_id",
            "transaction_timestamp",
            "customer_id",
            "transaction_type",
            "amount",
            "status",
            "merchant_name",
        )
        .orderBy(F.col("transaction_timestamp").desc_nulls_first(), "transaction_id")
        .limit(n)
    )


def top_customers_from_summary(summary: DataFrame, as_of, days: int = 30, n: int = 50) -> DataFrame:
    """Top spenders of the look-back window answered from the customer daily summary.

    The mean is the unweighted mean of the stored daily means.
    """
    agg = summary.filter(on_or_after("transaction_date", as_of, days)).groupBy("customer_id").agg(
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        F.sum("total_amount").cast("decimal(25,2)").alias("total_spent"),
        F.sum("avg_amount").alias("_daily_means"),
        F.count("avg_amount").alias("_days"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return (
        agg.select(
            "customer_id",
            "total_transactions",
            "total_spent",
            mean_double("_daily_means", "_days").alias("avg_transaction"),
            "last_transaction_date",
        )
        .orderBy(F.col("total_spent").desc(), "customer_id")
        .limit(n)
    )


# Short lookups from the operations handbook.


def top_spenders(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest completed spend."""
    return (
        fact.filter(_completed())
        .groupBy("customer_id")
        .agg(_money(name="total_spent"))
        .orderBy(F.col("total_spent").desc(), "customer_id")
        .limit(n)
    )


def category_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue per merchant category, no filter on the category; largest first."""
    return (
        fact.filter(_completed())
        .groupBy("merchant_category")
        .agg(_money(name="total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "merchant_category")
    )


def count_on_date(fact: DataFrame, as_of) -> DataFrame:
    """Rows dated exactly ``as_of``; one row, 0 when none."""
    from ledgerflow.functions.columns import as_date_literal

    return fact.filter(F.col("transaction_date") == as_date_literal(as_of)).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count")
    )


def top_customers_gross(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest value of any status."""
    return (
        fact.groupBy("customer_id")
        .agg(_money(name="total"))
        .orderBy(F.col("total").desc(), "customer_id")
        .limit(n)
    )


def fraud_alerts(fact: DataFrame) -> DataFrame:
    """Every fact row labelled fraudulent, all columns."""
    return fact.filter(F.col("is_fraudulent"))


def daily_volume_history(fact: DataFrame) -> DataFrame:
    """Count and value for every business date present, newest first."""
    return (
        fact.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("count"), _money(name="total"))
        .orderBy(F.col("transaction_date").desc())
    )


def top_merchant_names(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchant names with the largest completed value, names merged across ids."""
    return (
        fact.filter(_completed())
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("count"), _money(name="total"))
        .orderBy(F.col("total").desc(), "merchant_name")
        .limit(n)
    )


def overall_fraud_rate(fact: DataFrame) -> DataFrame:
    """100 * fraudulent rows / all rows, unrounded; NULL for an empty fact."""
    agg = fact.agg(F.count_if(F.col("is_fraudulent")).alias("_fraud"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(F.try_divide(F.col("_fraud") * 100.0, F.col("_rows").cast("double")).alias("fraud_rate_pct"))


def customer_transactions(fact: DataFrame, customer_id: str) -> DataFrame:
    """Every fact row of one customer, matched exactly."""
    return fact.filter(F.col("customer_id") == F.lit(customer_id))
