"""As-of joins and sliding windows against plain Python, over made-up rows with one customer cut into many ranges."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.asof import as_of_join
from ledgerflow.operators.behaviour import customer_behaviour
from ledgerflow.operators.compromise import compromised_merchants

START = dt.datetime(2025, 7, 1)
BUSY = 300_000


@pytest.fixture(scope="module")
def fact(spark):
    """Customer 0 has 300,000 transactions in half a year, many of them at the same second; 50 others have a few."""
    rows = spark.range(BUSY + 1000)
    draw = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    seconds = F.when(F.col("id") < BUSY, draw(1, 15_000_000)).otherwise(draw(1, 400_000))
    return rows.select(
        F.format_string("T%07d", "id").alias("transaction_id"),
        F.when(F.col("id") < BUSY, "C0").otherwise(F.concat(F.lit("C"), 1 + draw(2, 50))).alias("customer_id"),
        F.when(draw(3, 500) > 0, F.timestamp_seconds(F.lit(int(START.replace(tzinfo=dt.timezone.utc).timestamp())) + seconds)).alias("transaction_timestamp"),
        (draw(4, 100_000) / 100).cast("decimal(15,2)").alias("amount"),
        F.when(draw(5, 4) > 0, F.concat(F.lit("M"), draw(6, 3000))).otherwise("UNKNOWN").alias("merchant_id"),
        (draw(7, 100) == 0).alias("is_fraudulent"),
    ).cache()


def test_behaviour_of_a_customer_in_many_ranges(fact):
    found = {r.transaction_id: r for r in customer_behaviour(fact, pieces=23).collect()}
    rows = [r for r in fact.collect() if r.transaction_timestamp]
    assert set(found) == {r.transaction_id for r in rows}
    customers = {}
    for r in rows:
        customers.setdefault(r.customer_id, []).append(r)
    for own in customers.values():
        own.sort(key=lambda r: r.transaction_timestamp)
        times = [r.transaction_timestamp for r in own]
        cents = np.concatenate(([0], np.cumsum([int(r.amount * 100) for r in own])))
        met = {}
        for r in own:
            met.setdefault(r.merchant_id, r.transaction_timestamp)
        for r in own:
            now = bisect_left(times, r.transaction_timestamp)
            day, month = (bisect_left(times, r.transaction_timestamp - dt.timedelta(days=days)) for days in (1, 30))
            got = found[r.transaction_id]
            assert (got.count_24h, got.amount_24h) == (now - day, Decimal(int(cents[now] - cents[day])) / 100)
            assert got.avg_amount_30d == (pytest.approx((cents[now] - cents[month]) / 100 / (now - month)) if now > month else None)
            assert got.seconds_since_previous == (int((r.transaction_timestamp - times[now - 1]).total_seconds()) if now else None)
            assert got.is_new_merchant == (r.merchant_id != "UNKNOWN" and met[r.merchant_id] == r.transaction_timestamp)


def test_compromised_merchants_of_a_customer_in_many_ranges(fact):
    """Ten merchants, so that many frauds in a row happen at one of them."""
    few = fact.withColumn("merchant_id", F.when(F.col("merchant_id") == "UNKNOWN", "UNKNOWN").otherwise(F.substring("merchant_id", 1, 2)))
    few = few.where("customer_id <> 'C7' OR NOT is_fraudulent")
    rows = [r for r in few.collect() if r.transaction_timestamp]
    for days in (30, 1):
        frauds, visited, victims = {}, {}, {}
        for r in rows:
            if r.is_fraudulent:
                frauds.setdefault(r.customer_id, []).append((r.transaction_timestamp, r.merchant_id))
        for own in frauds.values():
            own.sort()
        for r in rows:
            if r.is_fraudulent or r.merchant_id == "UNKNOWN":
                continue
            visited.setdefault(r.merchant_id, set()).add(r.customer_id)
            own = frauds.get(r.customer_id, [])
            for at, merchant in own[bisect_right(own, (r.transaction_timestamp, "~")):]:
                if at > r.transaction_timestamp + dt.timedelta(days=days):
                    break
                if merchant != r.merchant_id:
                    victims.setdefault(r.merchant_id, set()).add(r.customer_id)
                    break
        overall = sum(map(len, victims.values())) / sum(map(len, visited.values()))
        found = {r.merchant_id: r for r in compromised_merchants(few, days, pieces=23).collect()}
        assert set(found) == set(visited)
        for merchant, customers in visited.items():
            r, hit = found[merchant], len(victims.get(merchant, ()))
            assert (r.customers, r.later_victims, r.victim_rate) == (len(customers), hit, hit / len(customers))
            assert r.lift == pytest.approx(r.victim_rate / overall)


def test_no_fraud_no_lift(fact):
    honest = compromised_merchants(fact.where("customer_id <> 'C0' AND NOT is_fraudulent"))
    assert honest.where("later_victims <> 0 OR victim_rate <> 0 OR lift IS NOT NULL").isEmpty() and not honest.isEmpty()


def test_later_rows_and_labels_change_nothing(fact):
    few = fact.where("customer_id <> 'C0'")
    border = START + dt.timedelta(days=2)
    columns = [c for c in customer_behaviour(few).columns if c != "is_fraudulent"]
    whole = customer_behaviour(few).where(F.col("transaction_timestamp") < border).select(columns)
    part = customer_behaviour(few.where(F.col("transaction_timestamp") < border).withColumn("is_fraudulent", ~F.col("is_fraudulent"))).select(columns)
    assert part.count() > 300
    assert whole.exceptAll(part).isEmpty() and part.exceptAll(whole).isEmpty()


def test_as_of_join_of_a_key_in_many_ranges(spark, fact):
    day = lambda n: START + dt.timedelta(days=n)
    versions = [("C0", day(n), n) for n in (3, 50, 51, 120)] + [("C1", None, -1), ("C1", day(1), 1), ("C2", day(400), 2), (None, day(0), 9), ("C3", day(1), 4), ("C3", day(1), 5)]
    rows = fact.select("transaction_id", "customer_id", "transaction_timestamp").union(
        spark.createDataFrame([("none", None, day(5)), ("on time", "C0", day(50)), ("no time", "C2", None)], "a string, b string, c timestamp"))
    table = spark.createDataFrame(versions, "customer_id string, valid_from timestamp, value int")
    found = as_of_join(rows, table, "customer_id", "transaction_timestamp", pieces=23).collect()
    assert sorted(r.transaction_id for r in found) == sorted(r.transaction_id for r in rows.collect())
    known = {}
    for key, at, value in sorted((v for v in versions if v[0]), key=lambda v: (v[0], v[1] or dt.datetime.min, v[2])):
        known.setdefault(key, []).append((at or dt.datetime.min, value))
    for r in found:
        own = known.get(r.customer_id, [])
        place = bisect_right([at for at, _ in own], r.transaction_timestamp or dt.datetime.max)
        assert (r.version.value if r.version else None) == (own[place - 1][1] if place else None), r
