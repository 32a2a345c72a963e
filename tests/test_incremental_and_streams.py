"""Incremental loading and the streaming jobs against their batch answers."""

import datetime as dt
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning
from ledgerflow.plans import metrics, reports
from ledgerflow.plans.inputs import load_fact, read_feed
from ledgerflow.schemas import FACT_SCHEMA, FEED_SCHEMA
from ledgerflow.session import new_run_dir
from ledgerflow.streaming import jobs as streams

LINEAGE = ("etl_processed_timestamp", "etl_job_id")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def replay(spark, table, schema, start, slices=3):
    """Feed ``table`` to a stream in arrival slices of landing file, restarting each time."""
    root = new_run_dir(spark, "test-stream")
    staged_path = f"{root}/staged"
    table.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    names = sorted(r[0] for r in staged.select("source_file").distinct().collect())
    bounds = [names[min(len(names) - 1, (i + 1) * len(names) // slices)] for i in range(slices)]
    low = None
    for high in bounds:
        cond = F.col("source_file") <= high if low is None else (F.col("source_file") <= high) & (F.col("source_file") > low)
        staged.filter(cond).write.mode("append").parquet(f"{root}/landing")
        query = start(spark.readStream.schema(schema).parquet(f"{root}/landing"), f"{root}/state",
                      f"{root}/checkpoint", available_now=True)
        query.awaitTermination()
        low = high
    return f"{root}/state"


def test_stream_kpis_equal_batch(spark, data_root):
    fact, _ = load_fact(spark, f"{data_root}/sf0.001")
    state = replay(spark, fact, FACT_SCHEMA, streams.start_kpis)
    assert same_rows(streams.current_kpis(spark, state), metrics.transaction_kpis(fact))
    assert same_rows(streams.current_volume_by_type(spark, state), metrics.volume_by_type(fact))
    assert same_rows(streams.current_volume_by_status(spark, state), metrics.volume_by_status(fact))
    assert same_rows(streams.current_recent_daily_volume(spark, state), metrics.recent_daily_volume(fact))


def months_of(table):
    """The rows of each landing month, in ascending order."""
    month = F.regexp_extract("source_file", r"(\d{6})", 1)
    for name in sorted(r[0] for r in table.select(month).distinct().collect()):
        yield name, table.where(month == name)


@pytest.mark.parametrize("breaks", [{2}, {0, 1, 4}])
def test_stream_kpis_survive_breaks(spark, data_root, breaks):
    """A stream that breaks off in mid-batch goes on from its saved progress; a batch reads only the totals of the one before."""
    root = new_run_dir(spark, "test-restart")
    load_fact(spark, f"{data_root}/sf0.001")[0].write.parquet(f"{root}/fact")
    fact = spark.read.parquet(f"{root}/fact")
    seen, left = None, set(breaks)

    def break_off(batch_id):
        if batch_id in left:
            left.remove(batch_id)
            raise RuntimeError("planned break")

    for batch, (month, rows) in enumerate(months_of(fact)):
        rows.write.mode("append").parquet(f"{root}/landing")
        for expect_break in ([True, False] if batch in breaks else [False]):
            stream = spark.readStream.schema(FACT_SCHEMA).parquet(f"{root}/landing")
            query = streams.start_kpis(stream, f"{root}/state", f"{root}/checkpoint", available_now=True, stored=break_off)
            if expect_break:
                with pytest.raises(StreamingQueryException, match="planned break"):
                    query.awaitTermination()
            else:
                query.awaitTermination()
        seen = rows if seen is None else seen.union(rows)
        if batch in (1, 2, 5):
            assert same_rows(streams.current_kpis(spark, f"{root}/state"), metrics.transaction_kpis(seen))
        if batch:
            # The test's own copy of an older batch: nothing may need it any more.
            shutil.rmtree(f"{root}/state/totals/batch_id={batch - 1}".removeprefix("file:"))
    assert not left
    assert same_rows(streams.current_kpis(spark, f"{root}/state"), metrics.transaction_kpis(fact))


@pytest.mark.parametrize("slide", ["1 hour", "15 minutes"])
def test_stream_hourly_windows_equal_batch(spark, data_root, slide):
    fact, _ = load_fact(spark, f"{data_root}/sf0.001")
    state = replay(spark, fact, FACT_SCHEMA, partial(streams.start_hourly_activity, slide=slide))
    w = F.window("transaction_timestamp", "1 hour", slide)
    batch = (
        fact.filter(F.col("transaction_timestamp").isNotNull())
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
             F.count_if("is_fraudulent").alias("fraud_alerts"), F.count_if(F.col("status") == "FAILED").alias("failed_transactions"))
        .select(F.col("w.start").alias("window_start"), "transaction_count", "total_amount", "fraud_alerts",
                "failed_transactions")
    )
    got = streams.current_hourly_activity(spark, state).select(*batch.columns)
    assert same_rows(got, batch)


def test_stream_ingest_equals_clean_transactions(spark, data_root):
    feed = read_feed(spark, f"{data_root}/odd")
    state = replay(spark, feed, FEED_SCHEMA, streams.start_ingest)
    assert same_rows(streams.current_clean_transactions(spark, state), cleaning.clean_transactions(feed))
    quarantined = streams.current_quarantine(spark, state).count()
    assert quarantined + cleaning.clean_transactions(feed).count() == feed.count()


def test_stream_fraud_alerts_once_per_id(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    state = replay(spark, feed, FEED_SCHEMA, streams.start_fraud_alerts)
    alerts = streams.current_fraud_alerts(spark, state)
    assert alerts.count() == alerts.select("transaction_id").distinct().count()
    fact, _ = load_fact(spark, f"{data_root}/sf0.001")
    expected = reports.fraud_alerts(fact).select("transaction_id")
    assert same_rows(alerts.select("transaction_id"), expected)
