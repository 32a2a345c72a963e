"""Enrichment of clean transactions into fact rows.

Calendar parts, the amount band, the part of day, two customer-day window columns, the
risk flag and lineage columns are appended to each clean row.

The customer-day columns are the expensive part. A plain window partitioned by customer
and date sends a whole customer-day to one task, and one busy customer can hold a large
share of all rows. So :func:`stage_in_pieces` stores the rows range-partitioned on the date and
the running-sum order, each with the number of its range and the count and running sum
within it. :func:`add_daily_activity` adds what the other ranges of a customer-day hold, without
another shuffle. All days take this path, whatever their size, and because the range numbers are
read from files, every later step sees the same ones. Each range holds few dates, so the enriched
rows can be written by date as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import amount_band, as_timestamp_literal, job_id, part_of_day, to_money
from ledgerflow.schemas import FACT_COLUMNS
from ledgerflow.session import new_run_dir, shuffle_partitions

HIGH_RISK_AMOUNT = 5000
HIGH_RISK_DAILY_COUNT = 20


def add_calendar_parts(df: DataFrame) -> DataFrame:
    """year, month, day, day_of_week (Sunday 1 to Saturday 7) and, for rows with a timestamp column, hour."""
    d = F.col("transaction_date")
    parts = {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "day_of_week": F.dayofweek(d)}
    if "transaction_timestamp" in df.columns:
        parts["hour"] = F.hour("transaction_timestamp")
    return df.withColumns(parts)


def add_amount_category(df: DataFrame) -> DataFrame:
    return df.withColumn("amount_category", amount_band("amount"))


def add_time_of_day(df: DataFrame) -> DataFrame:
    """Part of day from the timestamp's hour; needs no calendar columns."""
    return df.withColumn("time_of_day", part_of_day(F.hour("transaction_timestamp")))


def _event_order():
    # Timestamp ascending with NULL first, then the id: a total order within a customer-day.
    return [F.col("transaction_timestamp").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]


def _day_number() -> Column:
    """Days since 1970, with a number of its own for rows without a date."""
    return F.coalesce(F.unix_date("transaction_date"), F.lit(-(2**31)))


def stage_in_ranges(df: DataFrame, order: list[Column], pieces: int | None = None, **in_order: Column) -> DataFrame:
    """Store ``df`` cut into even ranges of ``order`` and read it back with each row's ``_piece``, its range's number.

    There are as many ranges as the session has shuffle partitions, unless ``pieces`` says otherwise. The columns
    ``in_order`` are computed over the sorted rows of each range.
    """
    count = pieces or shuffle_partitions(df.sparkSession)
    path = f"{new_run_dir(df.sparkSession, 'ranges')}/rows"
    ranged = df.repartitionByRange(count, *order).withColumn("_piece", F.spark_partition_id())
    if in_order:
        ranged = ranged.sortWithinPartitions(*order).withColumns(in_order)
    ranged.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _activity_so_far(group: Column, counted: Column, cents: Column) -> Column:
    """For rows sorted by ``group``: how many rows of its group count, and the sum of ``cents`` up to each row.

    Only the rows of the group that is still open are held back, and of them only these three columns.
    """

    @F.pandas_udf("day_rows long, cents long")
    def activity(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def finished(rows):
            groups = rows.groupby("group", sort=False)
            return pd.DataFrame({"day_rows": groups["counted"].transform("sum"), "cents": groups["cents"].cumsum()})

        held = []
        for columns in batches:
            rows = pd.DataFrame(dict(zip(("group", "counted", "cents"), columns)))
            if rows.empty:
                continue
            if held and held[-1]["group"].iloc[-1] == rows["group"].iloc[-1]:
                held.append(rows)
                continue
            rows = pd.concat([*held, rows], ignore_index=True)
            closed = int((rows["group"] != rows["group"].iloc[-1]).sum())
            held = [rows[closed:]]
            if closed:
                yield finished(rows[:closed])
        if held:
            yield finished(pd.concat(held, ignore_index=True))

    # Spark drops the sort below a deterministic function where a later step sorts again.
    return activity.asNondeterministic()(group, counted, cents)


def stage_in_pieces(df: DataFrame, pieces: int | None = None, by_customer: bool = False) -> DataFrame:
    """Clean rows stored in ranges of date and running-sum order (see :func:`stage_in_ranges`), with their ``_activity``.

    With ``by_customer``, the ranges follow the customer first and then the date. The activity is the size of the row's customer-day within the range and the running sum there. Where rows have a
    ``_valid`` column, only valid ones count.
    """
    day = [F.col("transaction_date").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    order = [*(reversed(day) if by_customer else day), *_event_order()]
    valid = F.col("_valid") if "_valid" in df.columns else F.lit(True)
    cents = F.when(valid, (to_money("amount") * 100).cast("long"))
    activity = _activity_so_far(F.xxhash64("customer_id", _day_number()), F.coalesce(valid, F.lit(False)).cast("long"), F.coalesce(cents, F.lit(0)))
    return stage_in_ranges(df, order, pieces, _activity=activity)


def add_daily_activity(df: DataFrame, pieces: int | None = None) -> DataFrame:
    """Append ``daily_transaction_count`` and ``daily_cumulative_amount``.

    The count is the size of the row's customer-day (NULL dates of a customer form one
    day); the running sum adds amounts in (timestamp NULLs first, id) order up to and
    including the row. Every status counts.

    ``df`` comes from :func:`stage_in_pieces`; rows without a ``_piece`` are staged first.
    """
    if "_piece" not in df.columns:
        df = stage_in_pieces(df, pieces)
    base = df.withColumn("_day", _day_number())

    # Ranges follow the row order, so only the first and the last customer-day of a range can go on in
    # another one. With both orders that the ranges may have, these are at most four times as many as the ranges, which makes
    # both tables small enough to broadcast.
    places = [F.struct("_day", "customer_id"), F.struct("customer_id", "_day")]
    ends = [end(place)[name].alias(name) for place in places for end in (F.min, F.max) for name in ("_day", "customer_id")]
    pairs = F.array(*[F.struct(*ends[i:i + 2]) for i in range(0, len(ends), 2)])
    edges = base.groupBy("_piece").agg(pairs.alias("_edges")).select(F.explode("_edges").alias("_edge"))
    edges = F.broadcast(edges.select(F.col("_edge.customer_id").alias("_customer"), F.col("_edge._day").alias("_cut_day")).distinct())
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("_day") == F.col("_cut_day"))
    parts = base.join(edges, same_day, "left_semi").groupBy("customer_id", "_day", "_piece").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_total"))
    day = Window.partitionBy("customer_id", "_day")
    earlier = day.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select(
        F.col("customer_id").alias("_customer"), F.col("_day").alias("_cut_day"), F.col("_piece").alias("_part"),
        F.sum("_rows").over(day).alias("_day_count"), F.sum("_total").over(earlier).alias("_carry"),
    )
    within = F.col("_activity.cents").cast("decimal(20,0)") / 100
    out = base.join(F.broadcast(carry), same_day & (F.col("_piece") == F.col("_part")), "left").withColumns(
        {
            "daily_transaction_count": F.coalesce(F.col("_day_count"), F.col("_activity.day_rows")).cast("long"),
            "daily_cumulative_amount": (within + F.coalesce(F.col("_carry"), F.lit(0))).cast("decimal(25,2)"),
        }
    )
    kept = [c for c in df.columns if c not in ("_piece", "_activity")]
    return out.select(*kept, "daily_transaction_count", "daily_cumulative_amount")


def add_daily_count(df: DataFrame) -> DataFrame:
    """Append ``daily_transaction_count`` alone, without the running sum.

    Each row is joined with its customer-day's size from a map-side-combined aggregate, so no
    window has to hold a whole day: adaptive execution splits a skewed day on the row side of
    the join, or broadcasts the sizes when they are small. NULL customers and dates form
    groups of their own, as in :func:`add_daily_activity`.
    """
    keyed = df.withColumn("_day", _day_number())
    sizes = keyed.groupBy(F.col("customer_id").alias("_customer"), F.col("_day").alias("_size_day")).agg(
        F.count(F.lit(1)).alias("daily_transaction_count")
    )
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("_day") == F.col("_size_day"))
    return keyed.join(sizes, same_day, "left").drop("_day", "_customer", "_size_day")


def flag_high_risk(df: DataFrame, amount: float = HIGH_RISK_AMOUNT, daily_count: int = HIGH_RISK_DAILY_COUNT) -> DataFrame:
    """is_high_risk: amount above ``amount``, labelled fraud, or a customer-day above ``daily_count`` rows."""
    flag = (F.col("amount") > amount) | F.col("is_fraudulent") | (F.col("daily_transaction_count") > daily_count)
    return df.withColumn("is_high_risk", F.coalesce(flag, F.lit(False)))


def add_lineage(df: DataFrame, run_at) -> DataFrame:
    """etl_processed_timestamp = run_at and etl_job_id = ETL_yyyyMMdd_HHmmss of run_at."""
    return df.withColumns({"etl_processed_timestamp": as_timestamp_literal(run_at), "etl_job_id": job_id(run_at)})


def enrich_transactions(clean: DataFrame, run_at, pieces: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows: the clean rows with every derived column, in table order, and then the columns to ``keep`` of ``clean``.

    ``clean`` is best taken from :func:`stage_in_pieces`; otherwise it is staged at call time.
    """
    out = add_calendar_parts(clean)
    out = add_amount_category(out)
    out = add_time_of_day(out)
    out = add_daily_activity(out, pieces)
    out = flag_high_risk(out)
    out = add_lineage(out, run_at)
    return out.select(*FACT_COLUMNS, *keep)
