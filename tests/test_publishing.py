"""The batch job, its published tables, reruns, exports and storage statistics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.storage import partition_stats, table_storage_stats
from ledgerflow.plans import etl
from ledgerflow.plans.inputs import feed_clock, load_fact, read_feed, table_path
from ledgerflow.schemas import FACT_COLUMNS
from ledgerflow.session import new_run_dir


def without_lineage(df):
    return df.select(*[c for c in FACT_COLUMNS if c not in ("etl_processed_timestamp", "etl_job_id")])


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def published(spark, data_root):
    data_dir = f"{data_root}/odd"
    clock = feed_clock(read_feed(spark, data_dir))
    root = new_run_dir(spark, "test-etl")
    stats = etl.run_etl(spark, table_path(data_dir, "txn_feed"), root, clock.run_at, fmt="parquet").first()
    return data_dir, etl.Layout(root), stats, clock


def test_run_statistics(spark, published):
    data_dir, layout, stats, _ = published
    raw = read_feed(spark, data_dir)
    assert stats["records_read"] == raw.count()
    assert stats["records_read"] == stats["duplicates_removed"] + stats["invalid_records"] + stats["records_after_cleaning"]
    assert stats["records_written"] == stats["records_after_cleaning"]
    assert stats["etl_job_id"].startswith("ETL_") and stats["duration_seconds"] > 0


def test_written_fact_equals_enrichment(spark, published):
    data_dir, layout, _, clock = published
    fact, _ = load_fact(spark, data_dir, clock)
    stored = etl.read_fact(spark, layout.fact)
    assert same_rows(stored, fact)


def test_partition_stats_cover_the_fact(spark, published):
    _, layout, stats, _ = published
    parts = partition_stats(spark, layout.fact)
    assert parts.agg(F.sum("row_count")).first()[0] == stats["records_written"]
    assert parts.filter(F.col("file_count") < 1).count() == 0
    assert parts.filter(F.col("year").isNull()).count() <= 1


def test_storage_stats(spark, published):
    data_dir, layout, _, _ = published
    out = table_storage_stats(spark, {"txn_feed": table_path(data_dir, "txn_feed"), "fact": layout.fact}).collect()
    by_name = {r["table_name"]: r for r in out}
    assert by_name["txn_feed"]["row_count"] == read_feed(spark, data_dir).count()
    assert out[0]["total_bytes"] >= out[1]["total_bytes"]
    assert all(r["size_mib"] is not None for r in out)


def test_rerun_replaces_only_chosen_days(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    clock = feed_clock(read_feed(spark, data_dir))
    root = new_run_dir(spark, "test-rerun")
    etl.run_etl(spark, table_path(data_dir, "txn_feed"), root, clock.run_at, fmt="parquet")
    # Materialise the table as it was: the rerun replaces some of the files it reads.
    before = etl.read_fact(spark, etl.Layout(root).fact).checkpoint()
    dates = [clock.as_of, clock.as_of - dt.timedelta(days=1)]
    later = clock.run_at + dt.timedelta(days=1)
    after = etl.rerun_dates(spark, table_path(data_dir, "txn_feed"), root, dates, later)
    chosen = F.col("transaction_date").isin([F.lit(d) for d in dates])
    assert same_rows(after.filter(~chosen | F.col("transaction_date").isNull()),
                     before.filter(~chosen | F.col("transaction_date").isNull()))
    assert same_rows(without_lineage(after.filter(chosen)), without_lineage(before.filter(chosen)))
    assert after.filter(chosen).select("etl_job_id").distinct().count() == 1
    layout = etl.Layout(root)
    recon = etl.reconcile_summaries(after, etl.read_customer_summary(spark, layout), etl.read_merchant_summary(spark, layout))
    assert recon.filter(~F.col("balanced")).count() == 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_round_trip(spark, data_root, fmt):
    fact, _ = load_fact(spark, f"{data_root}/sf0.001")
    path = f"{new_run_dir(spark, 'test-export')}/fact_{fmt}"
    etl.export_fact(fact, path, fmt, "gzip")
    back = etl.read_exported_fact(spark, path, fmt)
    if fmt == "csv":
        # CSV cannot always tell empty text from NULL, so compare with both read as NULL.
        def blank_as_null(df):
            text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
            return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in text else c
                               for c in df.columns])

        back, fact = blank_as_null(back), blank_as_null(fact)
    assert same_rows(back, fact)


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError):
        etl.run_etl(spark, "/nonexistent", "/nonexistent-out", dt.datetime(2024, 1, 1), fmt="xml")
    with pytest.raises(ValueError):
        etl.export_fact(spark.range(1), "/nonexistent-out", "xml")


def test_month_partitions(spark, data_root):
    fact, _ = load_fact(spark, f"{data_root}/odd")
    path = f"{new_run_dir(spark, 'test-month')}/by_month"
    etl.write_by_month(fact, path)
    back = etl.read_fact(spark, path)
    assert same_rows(back, fact)
    assert back.filter((F.col("year") != F.year("transaction_date")) | (F.col("month") != F.month("transaction_date"))).count() == 0


def test_only_repeated_ids_are_compared(spark, data_root):
    """Rows whose id occurs once skip the comparison of copies; the rows and counts stay the same."""
    raw = read_feed(spark, f"{data_root}/odd")
    ids = raw.groupBy("transaction_id").count().where("count > 1")
    assert etl.repeated_ids(raw).count() == ids.count() > 0
    assert etl.repeated_ids(raw, most=0) is None
    direct, compared = (etl.stage_deduplicated(raw, reread).drop("_piece", "_activity") for reread in (True, False))
    assert direct.exceptAll(compared).isEmpty() and compared.exceptAll(direct).isEmpty()
