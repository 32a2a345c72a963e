"""The wide table that analysts query: transactions with the master data that was valid when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.asof import as_of_join

MART_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_timestamp", "customer_id", "transaction_type", "amount", "status", "channel",
    "is_high_risk", "account_type", "customer_city", "customer_risk_score", "merchant_id", "merchant_name", "merchant_category",
    "mcc_code", "merchant_country", "type_category", "type_risk_level",
]
MART_PARTITIONS = ("year", "month")


def from_the_start(history: DataFrame, key: str) -> DataFrame:
    """``history`` with each key's first version valid from the beginning of time, which NULL stands for."""
    first = history.groupBy(F.col(key).alias("_key")).agg(F.min("valid_from").alias("_begun"))
    dated = F.when(F.col("valid_from") > F.col("_begun"), F.col("valid_from"))
    return history.join(first, F.col(key) == F.col("_key")).withColumn("valid_from", dated).drop("_key", "_begun")


def transaction_mart(fact: DataFrame, customers: DataFrame, merchants: DataFrame, types: DataFrame, pieces: int | None = None) -> DataFrame:
    """Every fact row with its customer, merchant and type, plus ``year`` and ``month`` to partition by.

    ``customers`` and ``merchants`` are histories (:func:`ledgerflow.operators.warehouse.version_history`). A row takes the
    version valid at its timestamp: the first one if it is older than all, the latest if it has no timestamp. A merchant
    without any version keeps the fact's own name and category. ``types`` has one row for each type.
    """
    rows = fact.select(*[c for c in MART_COLUMNS if c in fact.columns], *MART_PARTITIONS)
    # Only what the table shows is carried from one join to the next.
    customers = customers.select("customer_id", "valid_from", "account_type", "city", "risk_score")
    merchants = merchants.select("merchant_id", "valid_from", "merchant_name", "category", "mcc_code", "country")
    rows = as_of_join(rows, from_the_start(merchants, "merchant_id"), "merchant_id", "transaction_timestamp", into="_merchant", pieces=pieces)
    known = F.col("_merchant").isNotNull()
    rows = rows.withColumns({
        "merchant_name": F.when(known, F.col("_merchant.merchant_name")).otherwise(F.col("merchant_name")),
        "merchant_category": F.when(known, F.col("_merchant.category")).otherwise(F.col("merchant_category")),
        "mcc_code": F.col("_merchant.mcc_code"),
        "merchant_country": F.col("_merchant.country"),
    }).drop("_merchant")
    rows = as_of_join(rows, from_the_start(customers, "customer_id"), "customer_id", "transaction_timestamp", into="_customer", pieces=pieces)
    types = types.select("transaction_type", F.col("category").alias("type_category"), F.col("risk_level").alias("type_risk_level"))
    wide = rows.join(types, "transaction_type", "left").withColumns({
        "account_type": F.col("_customer.account_type"),
        "customer_city": F.col("_customer.city"),
        "customer_risk_score": F.col("_customer.risk_score"),
    })
    return wide.select(*MART_COLUMNS, *MART_PARTITIONS)
