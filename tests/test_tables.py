"""Stored tables: exports, compaction, histories, replacement in place, alerts and what scans read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import warehouse
from ledgerflow.operators.storage import table_storage_stats
from ledgerflow.plans import etl, jobs, metrics
from ledgerflow.plans.inputs import build_fact, load_row_fact, read_customer_export
from ledgerflow.session import new_run_dir
from rows import feed_df, feed_row

RUN_AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_reports_scan_only_their_columns(spark, data_root, capsys):
    jobs.daily_volume_trend_job(spark, f"{data_root}/odd").explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split("struct<")[1].rstrip(">").split(",")}
        assert read == {"transaction_id", "transaction_date", "customer_id", "amount", "source_file"}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_keep_any_text(spark, fmt):
    # Made-up names with everything that CSV treats specially.
    names = ['Say "hi"', "two\nlines", "back\\slash", 'ends in \\"', ' spaces , and "\n" both ', "", None]
    fact = build_fact(feed_df(spark, [feed_row(i, merchant_name=name) for i, name in enumerate(names)]), RUN_AT)
    path = new_run_dir(spark, "export")
    etl.export_fact(fact, path, fmt)
    assert same_rows(etl.read_exported_fact(spark, path, fmt), fact)


def test_tables_without_rows_have_files(spark):
    path = new_run_dir(spark, "empty")
    spark.range(0).write.parquet(path)
    row = table_storage_stats(spark, {"nothing": path}).first()
    assert row["row_count"] == 0 and row["file_count"] == 1 and row["total_bytes"] > 0


@pytest.mark.parametrize("parts", [(), ("year", "month")])
def test_compaction_sorts_files_and_fills_them(spark, data_root, parts):
    fact = load_row_fact(spark, f"{data_root}/odd")
    path = new_run_dir(spark, "compact")
    warehouse.cluster_and_compact(fact, path, "transaction_date", parts, rows_per_file=300)
    stored = spark.read.parquet(path)
    assert same_rows(stored.select(*fact.columns), fact)
    place = stored.select(*parts, F.unix_date("transaction_date").alias("day"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    files = {}
    for row in place.orderBy("at").collect():
        files.setdefault((row["file"], *[row[p] for p in parts]), []).append(row["day"] if row["day"] is not None else -(2**31))
    assert all(len(days) <= 300 and days == sorted(days, reverse=True) for days in files.values())
    sizes = {}
    for (_, *part), days in files.items():
        sizes.setdefault(tuple(part), []).append(len(days))
    assert all(len(found) <= -(-sum(found) // 300) + 1 for found in sizes.values())


def test_history_does_not_depend_on_the_order_of_loads(spark, data_root):
    export = read_customer_export(spark, f"{data_root}/odd")
    whole = warehouse.customer_history(None, export)
    late = F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(2)) == 0
    stored = None
    for part in (export.where(~late), export.where(late), export):
        stored = warehouse.replace_table(warehouse.customer_history(stored, part), "history_in_parts")
    assert same_rows(spark.table("history_in_parts"), whole)
    assert whole.where("is_current").count() == export.select("customer_id").distinct().count()


def test_replacing_a_table_from_itself(spark):
    warehouse.replace_table(spark.range(5), "replaced_numbers")
    old = spark.table("replaced_numbers")
    warehouse.replace_table(old.selectExpr("id + 1 AS id"), "replaced_numbers")
    assert sorted(r[0] for r in spark.table("replaced_numbers").collect()) == [1, 2, 3, 4, 5]


def test_a_run_counts_its_own_rows_and_keeps_other_days(spark):
    root = new_run_dir(spark, "two-runs")
    for day, rows in (("2024-01-10", 3), ("2024-01-11", 2)):
        source = new_run_dir(spark, "landing")
        feed_df(spark, [feed_row(int(day[-2:]) * 10 + i, transaction_date=day) for i in range(rows)]).write.parquet(source)
        assert etl.run_etl(spark, source, root, RUN_AT, fmt="parquet").first()["records_written"] == rows
    layout = etl.Layout(root)
    fact = etl.read_fact(spark, layout.fact)
    assert fact.count() == 5
    assert etl.reconcile_summaries(fact, etl.read_customer_summary(spark, layout), etl.read_merchant_summary(spark, layout)).where("balanced").count() == 2


def test_alerts_are_stored_once(spark):
    quiet = [feed_row(i, transaction_date="2024-01-09") for i in range(4)]
    failing = [feed_row(10 + i, status="FAILED") for i in range(4)]
    found = metrics.service_alerts(build_fact(feed_df(spark, quiet + failing), RUN_AT))
    path = new_run_dir(spark, "alerts")
    for _ in range(2):
        metrics.append_alerts(found, path)
    assert [(str(r["transaction_date"]), r["alert_type"]) for r in spark.read.parquet(path).collect()] == [("2024-01-10", "FAILED")]


def test_approximate_figures_are_close(spark, data_root):
    fact = load_row_fact(spark, f"{data_root}/sf0.01", ["transaction_type", "processing_time_ms"])
    exact = {r[0]: r[1] for r in fact.groupBy("transaction_date").agg(F.countDistinct("customer_id")).collect()}
    for row in metrics.daily_active_customers_approx(fact).collect():
        assert abs(row["active_customers"] - exact[row["transaction_date"]]) <= max(1, 0.05 * exact[row["transaction_date"]])
    kinds = {r[0]: sorted(r[1]) for r in fact.groupBy("transaction_type").agg(F.collect_list("processing_time_ms")).collect()}
    for row in metrics.latency_percentiles_approx(fact).collect():
        values = kinds[row["transaction_type"]]
        assert row["row_count"] == len(values)
        for name, share in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            below, upto = sum(v < row[name] for v in values), sum(v <= row[name] for v in values)
            assert below - 2 <= share * len(values) * 1.001 and upto + 2 >= share * len(values) * 0.999


def test_compaction_gathers_no_range_in_a_window(spark, data_root, monkeypatch):
    """Rows are numbered where they are stored; numbering them in a window would sort a large day in one task."""
    monkeypatch.delattr(warehouse.F, "row_number")
    fact = load_row_fact(spark, f"{data_root}/sf0.001")
    path = new_run_dir(spark, "compact")
    warehouse.cluster_and_compact(fact, path, "transaction_date", ("year", "month"), rows_per_file=100)
    assert same_rows(spark.read.parquet(path).select(*fact.columns), fact)
