"""Activity over any number of days, answered from one small stored row for each day.

A day's row holds its exact sums and three sketches of fixed size: distinct customers, distinct merchants and
processing times. Sketches merge, so a period's figures need only its days' rows, never the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct counts are off by about 1.2 % (one standard error), ranks of processing times by about 0.3 %.
DISTINCT_LOG_SIZE, RANK_SIZE = 13, 800


def daily_sketches(fact: DataFrame) -> DataFrame:
    """One row for each ``transaction_date`` of ``fact``; rows without a date are left out."""
    return fact.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(25,2)").alias("amount"),
        F.hll_sketch_agg("customer_id", F.lit(DISTINCT_LOG_SIZE)).alias("customers"),
        F.hll_sketch_agg("merchant_id", F.lit(DISTINCT_LOG_SIZE)).alias("merchants"),
        F.kll_sketch_agg_bigint(F.col("processing_time_ms").cast("long"), F.lit(RANK_SIZE)).alias("latencies"),
    )


def rolling_activity(days: DataFrame, window_days: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For each stored day and each window, the figures of that many calendar days up to and including it.

    Counts and amounts are exact, distinct counts and the 95th percentile come from the sketches. Later days change
    no earlier row. One task handles a window length: it holds one row for each day, whatever the days' volume.
    """

    def over(length: int) -> DataFrame:
        past = Window.partitionBy("window_days").orderBy(F.unix_date("transaction_date")).rangeBetween(1 - length, 0)
        rows = days.withColumn("window_days", F.lit(length))
        rows = rows.select("transaction_date", "window_days", *[
            merged.over(past).alias(name) for name, merged in {
                "transaction_count": F.sum("rows"), "total_amount": F.sum("amount"), "customers": F.hll_union_agg("customers"),
                "merchants": F.hll_union_agg("merchants"), "latencies": F.kll_merge_agg_bigint("latencies"),
            }.items()
        ])
        return rows.select(
            "transaction_date", "window_days", "transaction_count", F.col("total_amount").cast("decimal(25,2)"),
            F.hll_sketch_estimate("customers").alias("active_customers"), F.hll_sketch_estimate("merchants").alias("active_merchants"),
            F.when(F.kll_sketch_get_n_bigint("latencies") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(0.95))).cast("int").alias("p95_ms"),
        )

    return reduce(DataFrame.unionByName, map(over, window_days))
