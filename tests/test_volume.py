"""Large jobs move their rows no more often than they must."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.operators import behaviour
from ledgerflow.operators.asof import as_of_join
from ledgerflow.plans import backup, etl
from ledgerflow.plans.inputs import load_fact, load_fact_by_customer
from ledgerflow.sources import customer_table, files
from tests.rows import feed_df, feed_row

RUN_AT = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """The plans of all partitioned tables that are written, by the last folder of their path."""
    plans = {}
    for module in (backup, etl, customer_table):
        def spy(df, path, *args, write=module.write_parquet, **kw):
            plans[path.rsplit("/", 1)[-1]] = plan(df)
            write(df, path, *args, **kw)

        monkeypatch.setattr(module, "write_parquet", spy)
    return plans


@pytest.fixture
def feed(spark, tmp_path):
    """Made-up transactions of five days, one of them with a copy that moves it to another day."""
    rows = [feed_row(n, transaction_date=f"2024-01-{10 + n % 5}", customer_id=f"C{n % 7}") for n in range(60)]
    rows.append(feed_row(3, transaction_date="2024-01-14", source_file="transactions_20240115_120000.csv"))
    feed_df(spark, rows).write.parquet(f"{tmp_path}/txn_feed.parquet")
    return str(tmp_path)


def test_a_backup_copies_tables_without_a_shuffle(spark, tmp_path, written):
    spark.range(20).withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(f"{tmp_path}/table")
    folder = backup.back_up({"table": spark.read.parquet(f"{tmp_path}/table")}, str(tmp_path / "backups"), RUN_AT)
    assert backup.restore(spark, folder, str(tmp_path / "restored"))["table"].count() == 20
    assert "Exchange" not in written["table"]


def test_customer_summary_is_written_as_it_is_added_up(spark, feed, tmp_path, written):
    etl.run_etl(spark, f"{feed}/txn_feed.parquet", str(tmp_path / "out"), RUN_AT, fmt="parquet")
    assert written["daily_summary"].count("Exchange") == 2 and "REBALANCE" not in written["daily_summary"]


def test_published_tables_are_compressed_well(spark, tmp_path):
    files.write_parquet(spark.range(5), f"{tmp_path}/table")
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(f"{tmp_path}/table").inputFiles())


def test_a_rerun_does_not_shuffle_the_feed(spark, feed, tmp_path, monkeypatch):
    root, staged = str(tmp_path / "out"), []
    etl.run_etl(spark, f"{feed}/txn_feed.parquet", root, RUN_AT, fmt="parquet")
    before = etl.read_fact(spark, f"{root}/transactions").drop("etl_processed_timestamp", "etl_job_id").collect()
    stage = etl.stage_in_pieces
    monkeypatch.setattr(etl, "stage_in_pieces", lambda df: staged.append(plan(df)) or stage(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        after = etl.rerun_dates(spark, f"{feed}/txn_feed.parquet", root, ["2024-01-13", "2024-01-14"], RUN_AT)
        assert sorted(after.drop("etl_processed_timestamp", "etl_job_id").collect(), key=str) == sorted(before, key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in staged[0] and "SortMergeJoin" not in staged[0]


def test_tasks_that_sort_rows_read_little(spark, tmp_path, monkeypatch):
    """A partitioned write cuts a stored file into as many tasks as its size asks for."""
    limit = "spark.sql.files.maxPartitionBytes"
    seen = []
    monkeypatch.setattr(session, "TASK_BYTES", 5_000_000)
    with session.enough_partitions(spark, 1):
        seen.append(spark.conf.get(limit))
    assert seen == ["5000000"] and spark.conf.get(limit, None) is None
    spark.conf.set(limit, "7m")
    try:
        with session.small_reads(spark):
            assert spark.conf.get(limit) == "7m"
    finally:
        spark.conf.unset(limit)


@pytest.mark.parametrize("most", [2, 32])
def test_few_partitions_are_written_side_by_side(spark, tmp_path, monkeypatch, most):
    """Partitions over the limit are sorted, so all rows arrive either way."""
    monkeypatch.setattr(session, "OPEN_PARTITIONS", most)
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    with session.unsorted_writes(spark):
        files.write_parquet(spark.range(50).selectExpr("id", "nullif(id % 5, 0) AS part"), f"{tmp_path}/table", partition_by="part")
    assert spark.conf.get(limit) == before
    assert sorted((r.id, r.part) for r in spark.read.parquet(f"{tmp_path}/table").fillna(0).collect()) == [(n, n % 5) for n in range(50)]


def test_customer_ranges_are_written_as_they_come(spark, feed, tmp_path, written):
    fact = load_fact_by_customer(spark, feed, lambda rows: 4)
    whole = load_fact(spark, feed)[0]
    assert sorted(fact.drop("range").collect(), key=str) == sorted(whole.collect(), key=str)
    customer_table.write_by_customer(fact, f"{tmp_path}/lookup")
    assert "Exchange rangepartitioning" not in written["rows"]
    assert sum(r.transaction_count for r in customer_table.lookup_costs(spark, f"{tmp_path}/lookup").collect()) == 60


def test_an_as_of_join_does_not_shuffle_stored_ranges(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 1), ("b", 3), (None, 3)], "k string, at long")
    versions = spark.createDataFrame([("a", 2, None), ("a", 4, "y"), ("b", 3, "z")], "k string, valid_from long, v string")
    found = as_of_join(rows, versions, "k", "at", pieces=2)
    got = {(r.k, r.at): r.version and r.version.v for r in found.collect()}
    assert got == {("a", 5): "y", ("a", 1): None, ("b", 3): "z", (None, 3): None}
    assert "last(_change" not in plan(found)


def test_behaviour_sorts_each_transaction_once(spark, monkeypatch):
    """Unless its customer fills several ranges."""
    columns = "transaction_id string, customer_id string, transaction_timestamp timestamp, amount decimal(15,2), merchant_id string, is_fraudulent boolean"
    start = dt.datetime(2025, 1, 1)
    rows = [(f"T{n}", f"C{n % 3}", start + dt.timedelta(hours=n), Decimal(n), "M1", False) for n in range(60)]
    counts, stage = [], behaviour.stage_in_ranges
    monkeypatch.setattr(behaviour, "stage_in_ranges", lambda df, *args, **kw: counts.append(df.count()) or stage(df, *args, **kw))
    found = {r.transaction_id: r for r in behaviour.customer_behaviour(spark.createDataFrame(rows, columns), pieces=1).collect()}
    assert counts == [60, 0]
    assert (found["T59"].count_24h, found["T59"].amount_24h, found["T59"].seconds_since_previous) == (8, sum(range(35, 59, 3)), 3 * 3600)
    assert (found["T0"].count_24h, found["T0"].avg_amount_30d, found["T0"].is_new_merchant) == (0, None, True)
