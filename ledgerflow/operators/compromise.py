"""Merchants where card data may have been stolen: their customers suffer fraud elsewhere soon afterwards.

For every visit it is enough to know the customer's next fraud at another merchant. Most often that is simply the
next fraud. If that one happened at the visited merchant itself, it is the first fraud after an unbroken run there. So
each moment of fraud is given the moment that follows its run, and each visit looks up one moment of fraud. All
lookups are as-of joins, which spread a customer of any size over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.asof import as_of_join
from ledgerflow.operators.cleaning import DEFAULTS

DAYS = 30
_DAY = 24 * 60 * 60 * 1_000_000


def _next_fraud(rows: DataFrame, moments: DataFrame, into: str, later: int, pieces: int | None) -> DataFrame:
    """``rows`` with the first of ``moments`` of the same customer that is at least ``later`` microseconds after ``at``."""
    # As-of joins look back in time, so time is turned round.
    asked = rows.withColumn("_asked", -F.col("at") - later)
    found = as_of_join(asked, moments.withColumn("_turned", -F.col("at")), "customer_id", "_asked", "_turned", into, pieces)
    return found.drop("_asked")


def fraud_moments(frauds: DataFrame, pieces: int | None = None) -> DataFrame:
    """``(customer_id, at, low, high, other_at)``: each moment with frauds, its merchants, and when the merchants next differ.

    ``low`` and ``high`` are the least and greatest merchant of the moment's frauds.
    """
    moments = frauds.groupBy("customer_id", "at").agg(F.min("merchant_id").alias("low"), F.max("merchant_id").alias("high"))
    followed = _next_fraud(moments, moments, "next", 1, pieces)
    same = F.coalesce((F.col("next.low") == F.col("low")) & (F.col("next.high") == F.col("high")), F.lit(False))
    ends = followed.where(~same).select("customer_id", "at", F.col("next.at").alias("other_at"))
    return _next_fraud(moments, ends, "end", 0, pieces).select("customer_id", "at", "low", "high", F.col("end.other_at").alias("other_at"))


def compromised_merchants(fact: DataFrame, days: int = DAYS, pieces: int | None = None) -> DataFrame:
    """How many customers of each merchant suffer fraud at another one within ``days`` after a visit.

    A visit is a row without fraud at a known merchant. ``later_victims`` counts customers, not frauds, and
    ``lift`` compares a merchant's ``victim_rate`` with that of all merchants together (NULL if nobody is a victim).
    Fraud at the merchant itself, at the moment of the visit or before it does not count. Rows without a time are left out.
    """
    rows = fact.where("transaction_timestamp IS NOT NULL").select(
        "customer_id", "merchant_id", "is_fraudulent", F.unix_micros("transaction_timestamp").alias("at"))
    visits = rows.where(~F.col("is_fraudulent") & (F.col("merchant_id") != DEFAULTS["merchant_id"])).drop("is_fraudulent")
    moments = fraud_moments(rows.where("is_fraudulent"), pieces)
    followed = _next_fraud(visits, moments, "fraud", 1, pieces)
    elsewhere = (F.col("fraud.low") != F.col("merchant_id")) | (F.col("fraud.high") != F.col("merchant_id"))
    hit_at = F.when(elsewhere, F.col("fraud.at")).otherwise(F.col("fraud.other_at"))
    hit = F.coalesce(hit_at - F.col("at") <= days * _DAY, F.lit(False))
    customers = followed.groupBy("merchant_id", "customer_id").agg(F.max(hit).alias("victim"))
    merchants = customers.groupBy("merchant_id").agg(F.count("*").alias("customers"), F.count_if("victim").alias("later_victims"))
    overall = merchants.agg((F.sum("later_victims") / F.sum("customers")).alias("_overall"))
    rate = F.col("later_victims") / F.col("customers")
    return merchants.crossJoin(F.broadcast(overall)).select(
        "merchant_id", "customers", "later_victims", rate.alias("victim_rate"),
        F.when(F.col("_overall") > 0, rate / F.col("_overall")).alias("lift"),
    )
