"""Hand-built rows for every threshold and NULL rule of cleaning, enrichment and reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import half_up_ratio
from ledgerflow.operators import cleaning, enrichment
from ledgerflow.plans import metrics, reports
from rows import feed_df, feed_row

RUN_AT = dt.datetime(2024, 1, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def fact_of(spark, rows, **kw):
    return enrichment.enrich_transactions(cleaning.clean_transactions(feed_df(spark, rows)), RUN_AT, **kw)


def by_id(df, column):
    return {r["transaction_id"]: r[column] for r in df.select("transaction_id", column).collect()}


def test_amount_bounds(spark):
    amounts = [None, -5.0, 0.0, 1_000_000.01, float("nan"), 0.01, 1_000_000.0, 0.004, 44.9411]
    clean = cleaning.clean_transactions(feed_df(spark, [feed_row(i, amount=a) for i, a in enumerate(amounts)]))
    kept = sorted(r["amount"] for r in clean.collect())
    assert kept == [Decimal("0.00"), Decimal("0.01"), Decimal("44.94"), Decimal("1000000.00")]


def test_amount_category_bounds(spark):
    amounts = [9.99, 10, 100, 1000, 10000]
    fact = fact_of(spark, [feed_row(i, amount=float(a)) for i, a in enumerate(amounts)])
    got = by_id(fact, "amount_category")
    assert [got[f"TXN{i:016X}"] for i in range(5)] == ["MICRO", "SMALL", "MEDIUM", "LARGE", "VERY_LARGE"]


def test_risk_flag_and_reason(spark):
    cases = [(5000.0, False), (5000.01, False), (10000.0, False), (10000.01, False), (20000.0, True)]
    rows = [feed_row(i, amount=a, is_fraudulent=f, customer_id=f"CUST{i:08d}") for i, (a, f) in enumerate(cases)]
    fact = fact_of(spark, rows)
    flags = by_id(fact, "is_high_risk")
    assert [flags[f"TXN{i:016X}"] for i in range(5)] == [False, True, True, True, True]
    review = {r["transaction_id"]: r["risk_reason"] for r in reports.high_risk_review(fact, "2024-01-12").collect()}
    assert [review.get(f"TXN{i:016X}") for i in range(5)] == [
        None, "Other Risk", "Other Risk", "High Amount", "Confirmed Fraud"]


def test_frequency_rule_flags_whole_day(spark):
    busy = [feed_row(i, customer_id="CUST00000002", transaction_timestamp=f"2024-01-10 10:00:{i:02d}") for i in range(21)]
    calm = [feed_row(100 + i, customer_id="CUST00000003") for i in range(20)]
    flags = by_id(fact_of(spark, busy + calm), "is_high_risk")
    assert all(flags[f"TXN{i:016X}"] for i in range(21))
    assert not any(flags[f"TXN{100 + i:016X}"] for i in range(20))


def test_time_of_day_bounds(spark):
    hours = [5, 6, 11, 12, 17, 18, 21, 22]
    rows = [feed_row(i, transaction_timestamp=f"2024-01-10 {h:02d}:30:00") for i, h in enumerate(hours)]
    rows.append(feed_row(99, transaction_timestamp="not a time"))
    got = by_id(fact_of(spark, rows), "time_of_day")
    assert [got[f"TXN{i:016X}"] for i in range(8)] == [
        "NIGHT", "MORNING", "MORNING", "AFTERNOON", "AFTERNOON", "EVENING", "EVENING", "NIGHT"]
    assert got[f"TXN{99:016X}"] == "NIGHT"


def test_weekday_numbers(spark):
    rows = [feed_row(i, transaction_date=d) for i, d in enumerate(["2024-01-06", "2024-01-07", "2024-01-08"])]
    got = by_id(fact_of(spark, rows), "day_of_week")
    assert [got[f"TXN{i:016X}"] for i in range(3)] == [7, 1, 2]


def test_null_ids_are_one_group(spark):
    raw = feed_df(spark, [feed_row(transaction_id=None, source_file=f"transactions_2024011{i}_000000.csv") for i in range(3)])
    stats = cleaning.cleaning_stats(raw).first().asDict()
    assert stats == {"records_read": 3, "duplicates_removed": 2, "invalid_records": 1, "records_after_cleaning": 0}
    reasons = sorted(r["reason"] for r in cleaning.rejected_rows(raw).collect())
    assert reasons == ["DUPLICATE", "DUPLICATE", "MISSING_FIELD"]


def test_later_invalid_copy_displaces_valid_one(spark):
    rows = [
        feed_row(1, amount=10.0, source_file="transactions_20240110_100000.csv"),
        feed_row(1, amount=-5.0, source_file="transactions_20240111_100000.csv"),
    ]
    raw = feed_df(spark, rows)
    assert cleaning.clean_transactions(raw).count() == 0
    kept = cleaning.dedupe_transactions(raw).first()
    assert kept["amount"] == -5.0


def test_identical_copies_collapse(spark):
    raw = feed_df(spark, [feed_row(1)] * 3 + [feed_row(2)])
    assert cleaning.dedupe_transactions(raw).count() == 2
    rejected = cleaning.rejected_rows(raw).collect()
    assert [r["reason"] for r in rejected] == ["DUPLICATE", "DUPLICATE"]


def test_bad_date_text_survives_as_null(spark):
    rows = [feed_row(1, transaction_date="junk"), feed_row(2, transaction_date="2025-02-30"),
            feed_row(3, transaction_date=""), feed_row(4, transaction_timestamp="2025-12-31T25:61:00")]
    clean = {r["transaction_id"]: r for r in cleaning.clean_transactions(feed_df(spark, rows)).collect()}
    assert len(clean) == 4
    assert all(clean[f"TXN{i:016X}"]["transaction_date"] is None for i in (1, 2, 3))
    assert clean[f"TXN{4:016X}"]["transaction_timestamp"] is None


def test_defaults(spark):
    row = feed_row(1, merchant_id=None, merchant_name=None, merchant_category=None, card_type=None,
                   currency=None, is_fraudulent=None)
    r = cleaning.clean_transactions(feed_df(spark, [row])).first()
    assert (r["merchant_id"], r["merchant_name"], r["merchant_category"], r["card_type"], r["currency"],
            r["is_fraudulent"]) == ("UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "EUR", False)


def test_running_total_ties_broken_by_id(spark):
    rows = [feed_row(2, amount=20.0), feed_row(1, amount=10.0), feed_row(3, amount=5.0, transaction_timestamp=None)]
    got = by_id(fact_of(spark, rows), "daily_cumulative_amount")
    assert got[f"TXN{3:016X}"] == Decimal("5.00")
    assert got[f"TXN{1:016X}"] == Decimal("15.00")
    assert got[f"TXN{2:016X}"] == Decimal("35.00")


def test_busy_day_split_matches_plain_window(spark):
    rows = [feed_row(i, customer_id="CUST00000009", amount=float(i % 7 + 1),
                     transaction_timestamp=f"2024-01-10 10:{i % 3:02d}:{i % 5:02d}" if i % 11 else None)
            for i in range(60)]
    rows += [feed_row(100 + i, customer_id="CUST00000010") for i in range(5)]
    plain = fact_of(spark, rows, pieces=1).select(
        "transaction_id", "customer_id", "daily_transaction_count", "daily_cumulative_amount")
    split = fact_of(spark, rows, pieces=20).select(
        "transaction_id", "customer_id", "daily_transaction_count", "daily_cumulative_amount")
    assert sorted(plain.collect()) == sorted(split.collect())
    last = plain.filter("customer_id = 'CUST00000009'").orderBy(F.col("daily_cumulative_amount").desc()).first()
    assert last["daily_transaction_count"] == 60
    assert last["daily_cumulative_amount"] == Decimal(sum(i % 7 + 1 for i in range(60)))


def test_segment_bounds(spark):
    spends = [999.99, 1000.0, 10000.0, 50000.0]
    rows = [feed_row(i, amount=a, customer_id=f"CUST{i:08d}") for i, a in enumerate(spends)]
    got = {r["customer_segment"]: r["customer_count"] for r in reports.customer_segments(fact_of(spark, rows)).collect()}
    assert got == {"Low Value": 1, "Medium Value": 1, "High Value": 1, "VIP": 1}


def test_look_back_bounds(spark):
    dates = ["2023-12-30", "2023-12-31", "2024-01-31"]
    rows = [feed_row(i, transaction_date=d) for i, d in enumerate(dates)]
    got = [r["transaction_date"].isoformat() for r in reports.daily_volume_trend(fact_of(spark, rows), "2024-01-30").collect()]
    assert got == ["2024-01-31", "2023-12-31"]


def test_monthly_running_sum(spark):
    rows = [feed_row(i, transaction_date=f"{2023 + (i + 1) // 13}-{(i % 12) + 1:02d}-05") for i in range(13)]
    out = reports.monthly_active_customers(fact_of(spark, rows)).collect()
    assert len(out) == 12
    assert [r["cumulative_customers"] for r in out] == list(range(13, 1, -1))


def test_exact_percentile(spark):
    rows = [feed_row(i, processing_time_ms=ms) for i, ms in enumerate([1, 2, 4])]
    r = reports.processing_latency(fact_of(spark, rows)).first()
    assert abs(r["p95_processing_ms"] - 3.8) < 1e-9


def test_empty_last_hour(spark):
    r = reports.last_hour_activity(fact_of(spark, [feed_row(1)]), "2024-02-01T00:00:00").first().asDict()
    assert r == {"transaction_count": 0, "total_amount": None, "avg_amount": None, "fraud_alerts": None,
                 "failed_transactions": None}


def test_kpis_on_empty_fact(spark):
    r = metrics.transaction_kpis(fact_of(spark, [feed_row(1, amount=-1.0)])).first().asDict()
    assert r["total_transactions"] == 0 and r["fraud_count"] == 0 and r["unique_customers"] == 0
    assert r["total_amount"] is None and r["avg_amount"] is None and r["latest_transaction"] is None


def test_cleaning_laws(spark, data_root):
    from ledgerflow.plans.inputs import read_feed

    raw = read_feed(spark, f"{data_root}/odd")
    stats = cleaning.cleaning_stats(raw).first()
    rejected = cleaning.rejected_rows(raw)
    clean = cleaning.clean_transactions(raw)
    assert stats["records_read"] == raw.count()
    assert stats["records_after_cleaning"] == clean.count()
    assert stats["records_read"] == stats["duplicates_removed"] + stats["invalid_records"] + stats["records_after_cleaning"]
    assert rejected.filter("reason = 'DUPLICATE'").count() == stats["duplicates_removed"]
    assert rejected.filter("reason <> 'DUPLICATE'").count() == stats["invalid_records"]


def test_busy_day_within_one_second_is_split(spark):
    # Every row of the busy day falls in the same second, so only the id orders them.
    rows = [feed_row(i, customer_id="CUST00000011", amount=float(i % 5 + 1),
                     transaction_timestamp="2024-01-10 10:00:00") for i in range(40)]
    rows += [feed_row(200 + i, customer_id="CUST00000012", transaction_date="2024-01-11",
                      transaction_timestamp="2024-01-11 09:00:00") for i in range(4)]
    cols = ["transaction_id", "customer_id", "daily_transaction_count", "daily_cumulative_amount"]
    plain = fact_of(spark, rows, pieces=1).select(*cols)
    split = fact_of(spark, rows, pieces=10).select(*cols)
    assert sorted(plain.collect()) == sorted(split.collect())
    by_id = {r["transaction_id"]: r["daily_cumulative_amount"] for r in split.collect()}
    assert by_id[f"TXN{39:016X}"] == Decimal(sum(i % 5 + 1 for i in range(40)))
    assert by_id[f"TXN{0:016X}"] == Decimal(1)


def test_split_matches_plain_window_on_the_feed(spark, data_root):
    from ledgerflow.plans.inputs import load_clean

    clean = load_clean(spark, f"{data_root}/sf0.001")
    cols = ["transaction_id", "daily_transaction_count", "daily_cumulative_amount"]
    plain = enrichment.add_daily_activity(clean, pieces=1).select(*cols)
    # Many small pieces cut most of the hot customer's days.
    split = enrichment.add_daily_activity(clean, pieces=200).select(*cols)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_heavily_repeated_rows_are_quarantined_in_chunks(spark):
    rows = [feed_row(1)] * 25
    rows += [feed_row(2, source_file="transactions_20240110_130000.csv")] * 3 + [feed_row(2)] * 2
    rows += [feed_row(3, amount=-5.0)] * 2 + [feed_row(5, transaction_id=None)] * 2 + [feed_row(4)]
    raw = feed_df(spark, rows)
    got = cleaning.rejected_rows(raw, chunk_rows=4)
    kept = cleaning.dedupe_transactions(raw)
    expected = raw.exceptAll(kept)
    duplicates = got.filter("reason = 'DUPLICATE'").drop("reason")
    assert duplicates.exceptAll(expected).count() == 0 and expected.exceptAll(duplicates).count() == 0
    assert duplicates.count() == 24 + 4 + 1 + 1
    assert sorted(r["reason"] for r in got.filter("reason <> 'DUPLICATE'").collect()) == [
        "AMOUNT_NOT_POSITIVE", "MISSING_FIELD"]


def test_running_total_of_a_customer_day_of_many_rows(spark):
    rows = spark.range(300_000).selectExpr(
        "'CUST00000013' AS customer_id", "DATE'2024-01-10' AS transaction_date", "concat('TXN', lpad(id, 16, '0')) AS transaction_id",
        "timestamp_seconds(1704880800 + pmod(xxhash64(id), 5000)) AS transaction_timestamp", "CAST(id % 97 + 0.25 AS DECIMAL(15,2)) AS amount",
    )
    order = Window.partitionBy("customer_id", "transaction_date").orderBy("transaction_timestamp", "transaction_id")
    plain = rows.select("transaction_id", F.sum("amount").over(order).cast("decimal(25,2)").alias("expected"))
    found = enrichment.add_daily_activity(rows, pieces=23)
    wrong = found.join(plain, "transaction_id").where("daily_cumulative_amount <> expected OR daily_transaction_count <> 300000")
    assert found.count() == 300_000 and wrong.count() == 0


def test_ratio_is_exact_for_large_totals(spark):
    pairs = [(60_000_000_000_000_007 + 7_919 * i, 3 + i) for i in range(500)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", half_up_ratio("n", "d", 0).cast("long").alias("ratio"))
    assert all(r.ratio == (2 * r.n + r.d) // (2 * r.d) for r in rows.collect())


def test_running_totals_need_no_shuffle_of_stored_ranges(spark, capsys):
    rows = spark.range(1000).selectExpr(
        "concat('CUST', id % 7) AS customer_id", "date_add(DATE'2024-01-10', CAST(id % 5 AS INT)) AS transaction_date", "CAST(id AS STRING) AS transaction_id",
        "timestamp_seconds(1704880800 + id) AS transaction_timestamp", "CAST(1 AS DECIMAL(15,2)) AS amount",
    )
    enrichment.add_daily_activity(enrichment.stage_in_pieces(rows, 3)).explain()
    ordered_again = [line for line in capsys.readouterr().out.splitlines() if "Window" in line and "transaction_timestamp" in line]
    assert not ordered_again
