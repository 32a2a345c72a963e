"""Generated feeds, defect injection and the fraud score model."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.generation import (
    MERCHANT_CATEGORIES,
    dense_index,
    generate_customers,
    generate_merchants,
    generate_transactions,
    inject_defects,
)
from ledgerflow.plans.inputs import read_customer_export, read_feed, read_merchant_export
from ledgerflow.schemas import CUSTOMER_EXPORT_SCHEMA, MERCHANT_EXPORT_SCHEMA


def test_generated_volumes_and_shares(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = generate_transactions(read_customer_export(spark, d), read_merchant_export(spark, d),
                                "2026-01-05", "2026-01-11", per_day=15000, seed=3).cache()
    per_day = {r[0]: r[1] for r in out.groupBy("transaction_date").count().collect()}
    assert per_day == {f"2026-01-{d:02d}": (9000 if d in (10, 11) else 15000) for d in range(5, 12)}
    n = out.count()
    assert out.select("transaction_id").distinct().count() == n
    assert out.filter(~F.col("transaction_id").rlike("^TXN[0-9A-F]{16}$")).count() == 0
    shares = {r[0]: r[1] / n for r in out.groupBy("status").count().collect()}
    assert abs(shares["COMPLETED"] - 0.95) < 0.01 and abs(shares["CANCELLED"] - 0.01) < 0.01
    fraud = out.filter("is_fraudulent").count() / n
    assert abs(fraud - 0.001) < 0.0005
    assert out.filter(F.col("merchant_id").isNotNull() & ~F.col("transaction_type").isin("PAYMENT", "ONLINE_PURCHASE")).count() == 0
    assert out.filter((F.col("transaction_type") == "WITHDRAWAL") & ~F.col("amount").isin(20.0, 50.0, 100.0, 200.0, 500.0)).count() == 0
    hours = out.select(F.substring("transaction_timestamp", 12, 2).cast("int").alias("h"))
    assert hours.agg(F.min("h"), F.max("h")).first() == (6, 22)
    bad_latency = out.filter(((F.col("status") == "COMPLETED") & ~F.col("processing_time_ms").between(50, 500))
                             | ((F.col("status") != "COMPLETED") & ~F.col("processing_time_ms").between(1000, 5000)))
    assert bad_latency.count() == 0
    again = generate_transactions(read_customer_export(spark, d), read_merchant_export(spark, d),
                                  "2026-01-05", "2026-01-11", per_day=15000, seed=3)
    assert again.exceptAll(out).count() == 0


def test_generated_rows_are_never_broadcast(spark, capsys):
    """They outnumber the customers and merchants they are joined with, whatever the date range."""
    customers, merchants = generate_customers(spark, 50, seed=1), generate_merchants(spark, 10, seed=1)
    generate_transactions(customers, merchants, "2026-01-01", "2026-01-31", per_day=1_000_000).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "BuildLeft" not in plan


def test_dense_index_is_a_permutation(spark):
    df = spark.range(1000).select(F.format_string("K%05d", "id").alias("k"))
    idx = dense_index(df, "k", buckets=7)
    got = sorted(r["_idx"] for r in idx.collect())
    assert got == list(range(1000))


def test_defects_keep_rows_and_rates(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.01")
    out = inject_defects(feed, duplicate_rate=0.01, missing_rate=0.05, seed=11)
    n = feed.count()
    extra = out.count() - n
    assert abs(extra - 0.01 * n) < 3 * (0.01 * 0.99 * n) ** 0.5
    # Every input row survives once, up to its merchant id.
    key = [c for c in feed.columns if c != "merchant_id"]
    assert out.select(*key).exceptAll(feed.select(*key)).count() == extra
    assert feed.select(*key).exceptAll(out.select(*key)).count() == 0
    assert inject_defects(feed, 0.01, 0.05, seed=11).exceptAll(out).count() == 0
    # Without extra copies, the merchant ids that are missing afterwards are those that were blanked.
    named = feed.where("merchant_id IS NOT NULL").count()
    blanked = named - inject_defects(feed, 0.0, 0.05, seed=11).where("merchant_id IS NOT NULL").count()
    assert abs(blanked - 0.05 * named) < 4 * (0.05 * 0.95 * named) ** 0.5


def _types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_generated_customers_and_merchants(spark):
    as_of = dt.date(2026, 1, 1)
    customers = generate_customers(spark, 2000, seed=5, as_of=as_of, partitions=3).cache()
    merchants = generate_merchants(spark, 500, seed=5, as_of=as_of, partitions=2).cache()
    assert _types(customers.schema) == _types(CUSTOMER_EXPORT_SCHEMA)
    assert _types(merchants.schema) == _types(MERCHANT_EXPORT_SCHEMA)

    ids = sorted(r[0] for r in customers.select("customer_id").collect())
    assert ids == [f"CUST{k:08d}" for k in range(1, 2001)]
    assert merchants.select("merchant_id").distinct().count() == 500
    c = customers.agg(F.min("account_created"), F.max("account_created"), F.min("risk_score"), F.max("risk_score")).first()
    assert as_of - dt.timedelta(days=5 * 365) <= c[0] <= c[1] <= as_of
    assert 0 <= c[2] <= c[3] <= 100
    assert {r[0] for r in customers.select("account_type").distinct().collect()} == {"STANDARD", "PREMIUM", "BUSINESS"}
    assert customers.filter(~F.col("email").rlike("^[a-z]+\\.[a-z]+[0-9]+@example\\.com$")).count() == 0
    m = merchants.agg(F.min("mcc_code"), F.max("mcc_code")).first()
    assert 1000 <= m[0] <= m[1] <= 9999
    assert {r[0] for r in merchants.select("category").distinct().collect()} <= set(MERCHANT_CATEGORIES)

    # The same seed gives the same rows whatever the partitioning.
    again = generate_customers(spark, 2000, seed=5, as_of=as_of, partitions=7)
    assert again.exceptAll(customers).count() == 0 and customers.exceptAll(again).count() == 0

    # Generated masters drive the transaction generator end to end.
    feed = generate_transactions(customers, merchants, "2026-01-05", "2026-01-05", per_day=3000, seed=5)
    assert feed.count() == 3000
    assert feed.join(customers, "customer_id", "left_anti").count() == 0
    assert feed.filter(F.col("merchant_id").isNotNull()).join(merchants, "merchant_id", "left_anti").count() == 0
