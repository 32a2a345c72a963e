"""Figures and lookups that are answered from stored tables instead of the whole fact."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.rolling import daily_sketches, rolling_activity
from ledgerflow.plans.inputs import load_fact
from ledgerflow.sources import customer_table


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return load_fact(spark, f"{data_root}/sf0.01")[0].cache()


def test_rolling_activity_within_its_promised_error(fact):
    days = daily_sketches(fact)
    found = rolling_activity(days, (1, 7, 365)).collect()
    rows = fact.select("transaction_date", "amount", "customer_id", "merchant_id", "processing_time_ms").toPandas()
    assert len(found) == 3 * rows["transaction_date"].nunique()
    near = lambda guess, exact: abs(guess - exact) <= max(1, 0.05 * exact)
    for r in found[::7]:
        span = rows[(rows["transaction_date"] <= r.transaction_date) & (rows["transaction_date"] > r.transaction_date - dt.timedelta(days=r.window_days))]
        assert (r.transaction_count, r.total_amount) == (len(span), span["amount"].sum())
        assert near(r.active_customers, span["customer_id"].nunique()) and near(r.active_merchants, span["merchant_id"].nunique())
        times = np.sort(span["processing_time_ms"].dropna().to_numpy())
        low, high = np.searchsorted(times, r.p95_ms, "left") + 1, np.searchsorted(times, r.p95_ms, "right")
        slack = max(1, 0.01 * len(times))
        assert low - slack <= 0.95 * len(times) <= high + slack
    assert max(len(r.customers) + len(r.merchants) + len(r.latencies) for r in days.collect()) < 50_000


def test_days_without_processing_times(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), 1.0, "a", "m", None), (None, 1.0, "b", "m", 5)],
                                 "transaction_date date, amount double, customer_id string, merchant_id string, processing_time_ms int")
    found = rolling_activity(daily_sketches(rows), (7,)).collect()
    assert [(r.transaction_count, r.active_customers, r.p95_ms) for r in found] == [(1, 1, None)]


def test_customer_lookup_reads_few_other_rows(spark, fact, tmp_path):
    path = str(tmp_path / "by_customer")
    customer_table.write_by_customer(fact, path)
    total = fact.count()
    costs = {r.customer_id: r for r in customer_table.lookup_costs(spark, path).collect()}
    assert sum(r.transaction_count for r in costs.values()) == total
    assert all(r.rows_in_files - r.transaction_count <= max(10_000, 0.01 * total) for r in costs.values())
    for customer in ["CUST00000001", max(costs), "nobody"]:
        own, expected = customer_table.customer_rows(spark, path, customer), fact.where(F.col("customer_id") == customer)
        assert own.columns == expected.columns
        assert own.exceptAll(expected).isEmpty() and expected.exceptAll(own).isEmpty()
    plan = customer_table.customer_rows(spark, path, max(costs))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
