"""Warehouse operations: conforming, constraint checks, seeding, dimension upserts,
compaction and merchant search."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, enrichment, warehouse
from ledgerflow.operators.search import search_merchants
from ledgerflow.plans.inputs import load_fact, read_customer_export, read_merchant_export, read_type_seed
from ledgerflow.schemas import CUSTOMER_DIM_SCHEMA, MERCHANT_DIM_SCHEMA, TXN_TYPE_SCHEMA, WAREHOUSE_FACT_COLUMNS
from ledgerflow.session import new_run_dir
from rows import feed_df, feed_row

RUN_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_conformed_fact_shape(spark, data_root):
    fact, _ = load_fact(spark, f"{data_root}/odd")
    out = warehouse.conform_fact_table(fact, RUN_AT)
    assert out.columns == WAREHOUSE_FACT_COLUMNS
    types = dict(out.dtypes)
    assert types["daily_transaction_count"] == "int" and types["daily_cumulative_amount"] == "decimal(15,2)"
    assert out.count() == fact.count()


def test_planted_violations_are_counted(spark):
    # Made-up rows: a repeated id, a missing date and an over-long merchant name.
    rows = [feed_row(1), feed_row(2), feed_row(3, transaction_date="junk"), feed_row(4, merchant_name="x" * 300)]
    fact = enrichment.enrich_transactions(cleaning.clean_transactions(feed_df(spark, rows)), RUN_AT)
    conformed = warehouse.conform_fact_table(fact, RUN_AT)
    doubled = conformed.unionByName(conformed.filter("transaction_id = 'TXN0000000000000001'"))
    got = {(r["table_name"], r["rule"]): r["violations"] for r in
           warehouse.check_constraints({"transactions_fact": doubled}).collect()}
    assert got[("transactions_fact", "primary_key")] == 1
    assert got[("transactions_fact", "not_null:transaction_date")] == 1
    assert got[("transactions_fact", "max_length:merchant_name")] == 1
    assert got[("transactions_fact", "decimal_range:amount")] == 0
    assert got[("transactions_fact", "not_null:year")] == 1


def test_seeding_twice_gives_eight_types(spark, data_root):
    seed = read_type_seed(spark, f"{data_root}/sf0.01")
    once = warehouse.seed_transaction_types(spark.createDataFrame([], TXN_TYPE_SCHEMA), seed)
    twice = warehouse.seed_transaction_types(once, seed)
    assert once.count() == 8 and twice.count() == 8
    assert once.exceptAll(twice).count() == 0


def test_existing_types_stay(spark):
    existing = spark.createDataFrame([("PAYMENT", "kept as is", "PAYMENT", "HIGH")], TXN_TYPE_SCHEMA)
    incoming = spark.createDataFrame([("PAYMENT", "Card payment", "PAYMENT", "LOW"),
                                      ("CHECK", "Check payment", "PAYMENT", "MEDIUM")], TXN_TYPE_SCHEMA)
    out = {r["transaction_type"]: r["description"] for r in warehouse.seed_transaction_types(existing, incoming).collect()}
    assert out == {"PAYMENT": "kept as is", "CHECK": "Check payment"}


def test_customer_dimension_keeps_latest_and_is_idempotent(spark, data_root):
    export = read_customer_export(spark, f"{data_root}/odd")
    first = warehouse.load_customer_dim(spark.createDataFrame([], CUSTOMER_DIM_SCHEMA), export, RUN_AT)
    path = f"{new_run_dir(spark, 'test-dim')}/customers"
    first.write.parquet(path)
    stored = spark.read.parquet(path)
    again = warehouse.load_customer_dim(stored, export, RUN_AT + dt.timedelta(days=1))
    assert first.count() == export.select("customer_id").distinct().count()
    assert stored.exceptAll(again).count() == 0 and again.exceptAll(stored).count() == 0
    latest = export.groupBy("customer_id").agg(F.max("updated_at").alias("u"))
    joined = stored.join(latest, "customer_id")
    assert joined.filter(F.col("u") != F.col("updated_at")).count() == 0


def test_newer_version_replaces_stored_row(spark):
    old = spark.createDataFrame(
        [("MERCH00000001", "Old Name", "Hotel", "DE", 1234, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        MERCHANT_DIM_SCHEMA,
    )
    export = spark.createDataFrame(
        [("MERCH00000001", "  New Name ", "HOTEL", "DE", 1234, dt.datetime(2025, 6, 1)),
         ("MERCH00000002", "Other", "Airline", "FR", 4321, dt.datetime(2025, 6, 1))],
        "merchant_id string, merchant_name string, category string, country string, mcc_code int, updated_at timestamp",
    )
    out = {r["merchant_id"]: r for r in warehouse.load_merchant_dim(old, export, RUN_AT).collect()}
    assert out["MERCH00000001"]["merchant_name"] == "  New Name " and out["MERCH00000001"]["category"] == "HOTEL"
    assert out["MERCH00000001"]["created_at"] == dt.datetime(2025, 1, 1)
    assert out["MERCH00000002"]["created_at"] is not None


def test_risk_scores_round_half_up(spark):
    export = spark.createDataFrame(
        [("CUST1", "A", "B", "a@example.com", None, "DE", None, dt.date(2024, 1, 1), "STANDARD", 100.5,
          dt.datetime(2025, 1, 1)),
         ("CUST2", "A", "B", "b@example.com", None, "DE", None, dt.date(2024, 1, 1), "STANDARD", 12.345,
          dt.datetime(2025, 1, 1))],
        read_customer_export_schema(),
    )
    out = {r["customer_id"]: r["risk_score"] for r in
           warehouse.load_customer_dim(spark.createDataFrame([], CUSTOMER_DIM_SCHEMA), export, RUN_AT).collect()}
    assert out == {"CUST1": Decimal("100.50"), "CUST2": Decimal("12.35")}


def read_customer_export_schema():
    from ledgerflow.schemas import CUSTOMER_EXPORT_SCHEMA

    return CUSTOMER_EXPORT_SCHEMA


def test_compaction_keeps_rows_and_bounds_files(spark, data_root):
    fact, _ = load_fact(spark, f"{data_root}/sf0.001")
    path = f"{new_run_dir(spark, 'test-compact')}/compacted"
    warehouse.cluster_and_compact(fact, path, "transaction_date", ("year", "month"), rows_per_file=40)
    back = spark.read.parquet(path)
    assert back.count() == fact.count()
    files = back.groupBy("year", "month", F.col("_metadata.file_path").alias("f")).count()
    assert files.filter(F.col("count") > 40).count() == 0
    per_part = files.groupBy("year", "month").agg(F.count("f").alias("files"), F.sum("count").alias("rows"))
    assert per_part.filter(F.col("files") > F.ceil(F.col("rows") / 40) + 1).count() == 0


def test_search_by_substring_and_trigram(spark):
    merchants = spark.createDataFrame(
        [("M1", "Golden River Inn"), ("M2", "Lumière Café"), ("M3", "golden river inn"), ("M1", "Golden River Inn")],
        "merchant_id string, merchant_name string",
    )
    sub = {r["merchant_id"] for r in search_merchants(merchants, "RIVER").collect()}
    assert sub == {"M1", "M3"}
    assert {r["merchant_id"] for r in search_merchants(merchants, "lumière").collect()} == {"M2"}
    tri = {r["merchant_id"]: r["similarity"] for r in search_merchants(merchants, "Golden Rivr", 0.3).collect()}
    assert set(tri) == {"M1", "M3"} and abs(tri["M1"] - tri["M3"]) < 1e-12
    exact = search_merchants(merchants, "golden river inn", 0.99).collect()
    assert {r["merchant_id"] for r in exact} == {"M1", "M3"} and all(r["similarity"] == 1.0 for r in exact)


def test_merchant_export_search_runs(spark, data_root):
    out = search_merchants(read_merchant_export(spark, f"{data_root}/sf0.01"), "shop")
    assert out.count() == out.select("merchant_id", "merchant_name").distinct().count()


def brute_force_trigrams(text):
    import re

    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    grams = set()
    for w in words:
        p = "  " + w + " "
        grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


def test_similarity_matches_brute_force(spark):
    from ledgerflow.operators.search import similarity

    pairs = [("Golden River Inn", "Golden Rivr"), ("Müller's Orchard Bistro", "muller orchard"), ("A-B c", "ab"),
             ("  spaced   name ", "spaced"), ("x", "y"), ("Café 24/7", "cafe 247")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r["s"] for r in df.select(similarity(F.col("a"), F.col("b")).alias("s")).collect()]
    for (a, b), s in zip(pairs, got):
        ta, tb = brute_force_trigrams(a), brute_force_trigrams(b)
        want = len(ta & tb) / len(ta | tb) if ta | tb else 0.0
        assert abs(s - want) < 1e-12, (a, b, s, want)
