"""The change table of the fact and the lineage of landing files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning
from ledgerflow.plans import changes
from ledgerflow.plans.inputs import read_feed
from ledgerflow.plans.lineage import data_lineage
from rows import feed_df, feed_row


def landed(month, n, **values):
    """A made-up feed row that landed in ``month``."""
    return feed_row(n, source_file=f"transactions_2024{month:02d}01_120000.csv", **values)


@pytest.fixture(scope="module")
def feed(spark):
    return feed_df(spark, [
        landed(1, 1), landed(1, 2), landed(1, 3), landed(1, 4, amount=-1.0), landed(1, 5), landed(1, 5), landed(1, None, transaction_id=None),
        landed(2, 1), landed(2, 2, amount=51.0), landed(2, 3, customer_id=None), landed(2, 4), landed(2, None, transaction_id=None),
        landed(3, 2, amount=51.0), landed(3, 3), landed(3, 5, country=None), landed(3, 6, amount=float("nan")),
    ]).cache()


EXPECTED = {
    ("202401", 1, "INSERT"), ("202401", 2, "INSERT"), ("202401", 3, "INSERT"), ("202401", 5, "INSERT"),
    ("202402", 2, "UPDATE"), ("202402", 3, "DELETE"), ("202402", 4, "INSERT"),
    ("202403", 3, "INSERT"), ("202403", 5, "UPDATE"),
}


def told(table):
    rows = [(r.landing_month, int(r.transaction_id[3:], 16), r.change_type) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_changes_of_each_month(spark, feed, tmp_path):
    table = changes.record_changes(spark, feed, str(tmp_path))
    assert told(table) == EXPECTED
    gone = table.where("change_type = 'DELETE'").first()
    assert gone.customer_id == "CUST00000001"
    assert told(changes.record_changes(spark, feed, str(tmp_path))) == EXPECTED


def test_a_run_reads_only_the_rows_of_its_month(spark, feed, tmp_path, monkeypatch):
    """Also where a month has no row with an id."""
    more = feed_df(spark, [landed(4, None, transaction_id=None)])
    feed.unionByName(more).write.parquet(f"{tmp_path}/feed")
    files, find = [], changes.repeated_ids
    monkeypatch.setattr(changes, "repeated_ids", lambda rows: files.append(rows.select(F.input_file_name()).distinct().collect()) or find(rows))
    assert told(changes.record_changes(spark, spark.read.parquet(f"{tmp_path}/feed"), f"{tmp_path}/table")) == EXPECTED
    assert [{f"landing_month=20240{m}" in row[0] for row in found} for m, found in enumerate(files, 1)] == [{True}, {True}, {True}, set()]


@pytest.mark.parametrize("broken", [1, 2, 3])
def test_a_broken_run_tells_no_change_twice(spark, feed, tmp_path, monkeypatch, broken):
    whole, calls = changes.write_changes, []

    def break_off(*args):
        calls.append(args)
        if len(calls) == broken:
            raise RuntimeError("planned break")
        whole(*args)

    monkeypatch.setattr(changes, "write_changes", break_off)
    with pytest.raises(RuntimeError, match="planned break"):
        changes.record_changes(spark, feed, str(tmp_path))
    assert told(changes.record_changes(spark, feed, str(tmp_path))) == EXPECTED


def test_changes_in_order_give_the_clean_rows(spark, data_root, tmp_path):
    feed = read_feed(spark, f"{data_root}/odd").where("source_file < 'transactions_202511'").cache()
    table = changes.record_changes(spark, feed, str(tmp_path))
    last = table.groupBy("transaction_id").agg(F.max(F.struct("landing_month", "change_type", F.struct(*changes.VALUES).alias("row"))).alias("last"))
    final = last.where("last.change_type <> 'DELETE'").select("transaction_id", "last.row.*")
    clean = cleaning.clean_transactions(feed).select(*final.columns)
    assert not clean.isEmpty() and final.exceptAll(clean).isEmpty() and clean.exceptAll(final).isEmpty()


def test_lineage_adds_up(spark, data_root):
    feed = read_feed(spark, f"{data_root}/odd")
    lineage = data_lineage(feed).cache()
    both = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert both(lineage.groupBy("source_file").agg(F.sum("row_count")), feed.groupBy("source_file").count())
    days = lineage.where("outcome = 'LOADED'").groupBy("transaction_date").agg(F.sum("row_count"))
    assert both(days, cleaning.clean_transactions(feed).groupBy("transaction_date").count())
    rejected = cleaning.rejected_rows(feed).groupBy("source_file", (F.col("reason") == "DUPLICATE").alias("replaced")).count()
    others = lineage.where("outcome <> 'LOADED'").groupBy("source_file", (F.col("outcome") == "REPLACED").alias("replaced")).agg(F.sum("row_count"))
    assert both(others, rejected)
    assert data_lineage(feed.limit(0)).isEmpty()
