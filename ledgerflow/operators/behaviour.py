"""Each customer's behaviour before every transaction, for models that may only use what was known then.

Rows are sorted by customer and time and cut into even ranges. The windows of a customer in one range are found
as the range is stored. For the few customers that fill several ranges, a sliding window is the difference of two
running totals: the one at the transaction less the one at the window's start. So each of their transactions also marks the starts of its windows on the customer's time line. All marks
are put in one order and cut into even ranges; each range is summed on its own and then raised by what the
customer has in earlier ranges. The work does not depend on how many rows a window holds, and a
customer of any size is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import mean_double
from ledgerflow.operators.cleaning import DEFAULTS
from ledgerflow.operators.enrichment import stage_in_ranges

SECOND = 1_000_000
DAY = 24 * 60 * 60 * SECOND
MONTH = 30 * DAY
#: Stands for the time of an earlier row where there is none.
NEVER = -(2**63)


def _windows_before(customer: Column, at: Column, cents: Column) -> Column:
    """For rows sorted by ``customer`` and ``at``: the sliding windows before each row, as far as its range reaches.

    Only the rows of the customer that is still open are held back.
    """

    @F.pandas_udf("count_24h long, cents_24h long, count_30d long, cents_30d long, previous long")
    def windows(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def finished(rows):
            borders = [0, *(np.flatnonzero(np.diff(rows["customer"])) + 1), len(rows)]
            times, total = rows["at"].to_numpy(), np.concatenate(([0], rows["cents"].to_numpy().cumsum()))
            now, day, month = (np.empty(len(rows), "int64") for _ in range(3))
            for start, end in pairwise(borders):
                own = times[start:end]
                for found, back in ((now, 0), (day, DAY), (month, MONTH)):
                    found[start:end] = start + own.searchsorted(own - back)
            first = np.repeat(borders[:-1], np.diff(borders))
            previous = np.where(now > first, times[now - 1], NEVER)
            return pd.DataFrame({"count_24h": now - day, "cents_24h": total[now] - total[day], "count_30d": now - month,
                                 "cents_30d": total[now] - total[month], "previous": previous})

        held = []
        for columns in batches:
            rows = pd.DataFrame(dict(zip(("customer", "at", "cents"), columns)))
            if rows.empty:
                continue
            last = rows["customer"].iloc[-1]
            if held and held[-1]["customer"].iloc[-1] == last == rows["customer"].iloc[0]:
                held.append(rows)
                continue
            rows = pd.concat([*held, rows], ignore_index=True)
            closed = int((rows["customer"] != last).sum())
            held = [rows[closed:]]
            if closed:
                yield finished(rows[:closed])
        if held:
            yield finished(pd.concat(held, ignore_index=True))

    # Spark drops the sort below a deterministic function where a later step sorts again.
    return windows.asNondeterministic()(customer, at, cents)


def customer_behaviour(fact: DataFrame, pieces: int | None = None) -> DataFrame:
    """One row for each fact row with a ``transaction_timestamp``: what its customer did before it.

    Earlier rows are the customer's rows of any status with a smaller timestamp; rows of the same moment do not see
    each other. ``count_24h`` and ``amount_24h`` cover the 24 hours before the row, ``avg_amount_30d`` the 30 days
    (NULL without rows), both ends as old as that included. ``seconds_since_previous`` is NULL for a
    customer's first rows. ``is_new_merchant`` tells a known merchant that no earlier row has.
    The fraud label is passed on and not used. ``transaction_id`` must be unique.
    """
    rows = fact.where(F.col("transaction_timestamp").isNotNull()).select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "merchant_id", "is_fraudulent",
        F.unix_micros("transaction_timestamp").alias("_at"),
    )
    order = [F.col("customer_id").asc_nulls_first(), F.col("_at").asc_nulls_first()]
    found = _windows_before(F.xxhash64("customer_id"), F.col("_at"), (F.col("amount") * 100).cast("long"))
    ranged = stage_in_ranges(rows, order, pieces, _before=found)
    # A border between two ranges cuts at most one customer, so few customers need the totals of other ranges.
    cut = ranged.groupBy("customer_id").agg(F.min("_piece").alias("_first"), F.max("_piece").alias("_last")).where("_first < _last")
    cut = F.broadcast(cut.select("customer_id"))
    money = lambda cents: (F.col(cents).cast("decimal(20,0)") / 100).cast("decimal(25,2)")
    plain = ranged.drop("_piece", "_before").columns
    whole = ranged.join(cut, "customer_id", "left_anti").select(
        *plain, F.col("_before.count_24h").alias("count_24h"), money("_before.cents_24h").alias("amount_24h"),
        F.col("_before.count_30d").alias("_count_30d"), money("_before.cents_30d").alias("_amount_30d"),
        F.when(F.col("_before.previous") > NEVER, F.col("_before.previous")).alias("_previous"),
    )
    parted = ranged.join(cut, "customer_id", "left_semi").select(*plain)
    windows = whole.unionByName(parted.join(_windows_over_ranges(parted, pieces), "transaction_id"))
    met = ranged.groupBy("customer_id", "merchant_id").agg(F.min("_at").alias("_met"))
    known = F.col("merchant_id") != DEFAULTS["merchant_id"]
    return windows.join(met, ["customer_id", "merchant_id"]).select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "count_24h", "amount_24h",
        mean_double("_amount_30d", "_count_30d").alias("avg_amount_30d"),
        F.floor((F.col("_at") - F.col("_previous")) / SECOND).cast("long").alias("seconds_since_previous"),
        (known & (F.col("_at") == F.col("_met"))).alias("is_new_merchant"),
        "is_fraudulent",
    )


def _windows_over_ranges(rows: DataFrame, pieces: int | None) -> DataFrame:
    """The sliding windows before each of ``rows``, whose customers may fill any number of ranges."""
    marks = rows.select("transaction_id", "customer_id", "amount", "_at", F.explode(F.array(F.lit(0), F.lit(DAY), F.lit(MONTH))).alias("_back"))
    own = F.col("_back") == 0
    marks = marks.select(
        "transaction_id", "customer_id", "_back", (F.col("_at") - F.col("_back")).alias("_at"),
        F.when(own, F.col("amount")).alias("_amount"), F.when(own, F.col("_at")).alias("_time"),
    )
    # Equal customers and times fall into one range, so rows of the same moment are never split.
    ranged = stage_in_ranges(marks, [F.col("customer_id").asc_nulls_first(), F.col("_at").asc_nulls_first()], pieces)
    totals = {"_rows": F.count("_time"), "_sum": F.sum("_amount"), "_latest": F.max("_time")}
    until = Window.partitionBy("customer_id", "_piece").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({name: total.over(until) for name, total in totals.items()})

    # A border between two ranges cuts at most one customer, so what is broadcast has fewer rows than twice the ranges.
    cut = ranged.groupBy("customer_id").agg(F.min("_piece").alias("_first"), F.max("_piece").alias("_last")).where("_first < _last")
    parts = ranged.join(F.broadcast(cut.select("customer_id")), "customer_id", "left_semi").groupBy("customer_id", "_piece").agg(
        *[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy("customer_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "customer_id", "_piece", F.sum("_rows").over(earlier).alias("_rows_before"), F.sum("_sum").over(earlier).alias("_sum_before"),
        F.max("_latest").over(earlier).alias("_latest_before"),
    )
    joined = local.join(F.broadcast(carried), ["customer_id", "_piece"], "left")
    none = F.lit(0).cast("decimal(25,2)")
    count = F.col("_rows") + F.coalesce("_rows_before", F.lit(0))
    amount = (F.coalesce("_sum", none) + F.coalesce("_sum_before", none)).cast("decimal(25,2)")
    at = lambda back, value: F.max(F.when(F.col("_back") == back, value))
    return joined.groupBy("transaction_id").agg(
        (at(0, count) - at(DAY, count)).alias("count_24h"),
        (at(0, amount) - at(DAY, amount)).cast("decimal(25,2)").alias("amount_24h"),
        (at(0, count) - at(MONTH, count)).alias("_count_30d"),
        (at(0, amount) - at(MONTH, amount)).alias("_amount_30d"),
        at(0, F.coalesce("_latest", "_latest_before")).alias("_previous"),
    )
