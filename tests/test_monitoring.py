"""The monitoring snapshot: one nested record that folds the headline figures together."""

import datetime as dt

from ledgerflow.operators.storage import table_storage_stats
from ledgerflow.plans import metrics
from ledgerflow.plans.inputs import load_fact, table_path


def test_snapshot_parts_equal_the_separate_figures(spark, data_root):
    data_dir = f"{data_root}/odd"
    fact, clock = load_fact(spark, data_dir)
    storage = table_storage_stats(spark, {name: table_path(data_dir, name) for name in ("txn_feed", "txn_type_seed")})
    snap = metrics.metrics_snapshot(fact, storage, clock.now).collect()
    assert len(snap) == 1
    row = snap[0]

    assert row["snapshot_time"] == clock.now.replace(tzinfo=None)
    assert row["transactions"].asDict() == metrics.transaction_kpis(fact).first().asDict()

    def as_set(rows):
        return sorted(tuple(r) for r in rows)

    assert as_set(row["by_status"]) == as_set(metrics.volume_by_status(fact).collect())
    assert as_set(row["by_type"]) == as_set(metrics.volume_by_type(fact).collect())
    # Arrays keep a fixed order: statuses and types by name, dates newest first.
    assert [r["status"] for r in row["by_status"]] == sorted(r["status"] for r in row["by_status"])
    assert [r["transaction_date"] for r in row["recent_days"]] == [
        r["transaction_date"] for r in metrics.recent_daily_volume(fact).collect()
    ]
    assert [tuple(r) for r in row["recent_days"]] == [tuple(r) for r in metrics.recent_daily_volume(fact).collect()]
    assert {r["table_name"]: r["row_count"] for r in row["tables"]} == {
        r["table_name"]: r["row_count"] for r in storage.collect()
    }


def test_snapshot_of_an_empty_fact_is_one_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    fact, _ = load_fact(spark, data_dir)
    empty = fact.limit(0)
    storage = table_storage_stats(spark, {"txn_type_seed": table_path(data_dir, "txn_type_seed")})
    rows = metrics.metrics_snapshot(empty, storage, dt.datetime(2025, 1, 1)).collect()
    assert len(rows) == 1
    assert rows[0]["transactions"]["total_transactions"] == 0
    assert rows[0]["by_status"] == [] and rows[0]["recent_days"] == []
