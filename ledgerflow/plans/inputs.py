"""Loading the project's tables from a data folder and deriving the fact from the raw feed.

A data folder holds one Parquet table per name: ``txn_feed`` (the landing feed),
``customer_export``, ``merchant_export`` and ``txn_type_seed``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date, parse_timestamp
from ledgerflow.operators.cleaning import REQUIRED_FIELDS, clean_rows, clean_transactions, dedupe_transactions
from ledgerflow.operators.enrichment import (
    HIGH_RISK_DAILY_COUNT,
    add_amount_category,
    add_calendar_parts,
    add_daily_count,
    add_time_of_day,
    enrich_transactions,
    stage_in_pieces,
    flag_high_risk,
)
from ledgerflow.schemas import CUSTOMER_EXPORT_SCHEMA, FEED_SCHEMA, MERCHANT_EXPORT_SCHEMA, TXN_TYPE_SCHEMA
from ledgerflow.session import enough_partitions, new_run_dir

# So many hashes take some 100 MB in each executor.
MOST_REPEATED_IDS = 3_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The raw transaction feed with the declared all-nullable schema.

    With ``columns``, only these, the landing file and the columns that cleaning tests are read. The
    deduplicating aggregate compares whole rows, so Spark cannot prune a column that it is given. Where one
    landing file holds different copies of a transaction, the columns read decide which of them is kept.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "txn_feed"))
    if columns is None:
        return feed
    needed = {*REQUIRED_FIELDS, "source_file", *columns}
    return feed.select(*[c for c in feed.columns if c in needed])


def read_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_EXPORT_SCHEMA).parquet(table_path(data_dir, "customer_export"))


def read_merchant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MERCHANT_EXPORT_SCHEMA).parquet(table_path(data_dir, "merchant_export"))


def read_type_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TXN_TYPE_SCHEMA).parquet(table_path(data_dir, "txn_type_seed"))


@dataclass(frozen=True)
class Clock:
    """The reporting clock of a replayed feed.

    ``as_of`` is the latest valid business date in the feed and ``now`` its latest valid
    event time; ``now`` also serves as the run time of a replayed batch job. Taking the clock
    from the data keeps reruns reproducible, where the wall clock would not.
    """

    as_of: dt.date | None
    now: dt.datetime | None

    @property
    def run_at(self) -> dt.datetime:
        return self.now or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _clock_columns() -> list[Column]:
    return [
        F.max(parse_date("transaction_date")).alias("as_of"),
        F.max(parse_timestamp("transaction_timestamp")).alias("now"),
    ]


def _clock_of(as_of, now) -> Clock:
    if now is not None and now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return Clock(as_of=as_of, now=now)


def feed_clock(raw: DataFrame) -> Clock:
    """One scalar aggregate over two text columns of the feed."""
    row = raw.agg(*_clock_columns()).first()
    return _clock_of(row["as_of"], row["now"])


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back.

    Later steps that read the rows more than once then re-read files instead of repeating
    the shuffles that produced them, and a lost executor costs a re-read, not a rerun.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_keys(keys: DataFrame, most: int = MOST_REPEATED_IDS) -> DataFrame:
    """Store ``keys`` to look for in a large table. Unless there are over ``most``, every task gets them all, so the table isn't shuffled."""
    found = stage(keys, "keys")
    return F.broadcast(found) if found.count() <= most else found


def repeated_ids(raw: DataFrame, most: int = MOST_REPEATED_IDS) -> DataFrame | None:
    """Hashes of the transaction ids that occur more than once, to be sent to every task; None if there are over ``most``.

    An id that shares its hash with another one counts as repeated, which is harmless: its copies are compared as usual.
    """
    hashes = raw.groupBy(F.xxhash64("transaction_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    found = stage(hashes.where("_rows > 1").select("_id"), "repeated_ids")
    return F.broadcast(found) if found.count() <= most else None


def one_copy_each(raw: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """The rows that :func:`dedupe_transactions` keeps, for ``raw`` rows that are cheap to read again.

    Only copies of the ``repeated`` ids (see :func:`repeated_ids`) are sorted and shuffled to be compared.
    """
    if repeated is None:
        return dedupe_transactions(raw)
    same_id = F.xxhash64("transaction_id") == F.col("_id")
    return raw.join(repeated, same_id, "left_anti").unionByName(dedupe_transactions(raw.join(repeated, same_id, "left_semi")))


def load_fact_by_customer(spark: SparkSession, data_dir: str, ranges: Callable[[int], int]) -> DataFrame:
    """The fact of a data folder's feed in ranges of customers, each row with the number of its ``range``.

    ``ranges`` tells from the number of feed rows how many there are.
    """
    raw = read_feed(spark, data_dir)
    rows = raw.count()
    with enough_partitions(spark, rows):
        staged = stage_in_pieces(clean_rows(one_copy_each(raw, repeated_ids(raw))), ranges(rows), by_customer=True)
    return enrich_transactions(staged.withColumn("range", F.col("_piece")), feed_clock(raw).run_at, keep=("range",))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of a data folder's feed, deduplicated once and staged."""
    return stage(clean_transactions(read_feed(spark, data_dir)), "clean")


def load_row_fact(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The fact's rows with their row-level columns only, planned lazily from the raw feed.

    Clean rows plus calendar parts, amount band and part of day; no customer-day window
    columns, risk flag or lineage. A report or summary that needs none of those runs as one
    plan (scan, deduplicating aggregate, cleaning filters, the report's own work): the clean
    feed is not written and read back, and no customer-day sizing runs. The rows are the
    same as those of :func:`load_fact`. ``columns`` names the feed columns to read (see
    :func:`read_feed`); hour and part of day need ``transaction_timestamp`` among them.
    """
    rows = add_amount_category(add_calendar_parts(clean_transactions(read_feed(spark, data_dir, columns))))
    return add_time_of_day(rows) if "transaction_timestamp" in rows.columns else rows


def load_risk_fact(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The row-level fact plus ``daily_transaction_count`` and ``is_high_risk``, planned lazily.

    For figures that count flagged rows but need no running sum: the customer-day count
    comes from a join with the day sizes (:func:`add_daily_count`), and the deduplicating
    shuffle of the feed is shared by both sides of that join, so nothing is staged.
    """
    needed = None if columns is None else ["is_fraudulent", *columns]
    return flag_high_risk(add_daily_count(load_row_fact(spark, data_dir, needed)))


def load_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-level fact plus ``is_high_risk``, for jobs that pass on whole rows.

    Of the customer-days only the busy ones matter for the flag. They are few, so the rows are not shuffled to meet them.
    """
    raw = read_feed(spark, data_dir)
    rows = clean_rows(one_copy_each(raw, repeated_ids(raw)))
    day = F.struct("customer_id", F.coalesce(F.unix_date("transaction_date"), F.lit(-(2**31))))
    busy = rows.groupBy(day.alias("_busy")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > HIGH_RISK_DAILY_COUNT)
    flagged = rows.join(stage_keys(busy), day == F.col("_busy"), "left").withColumn("daily_transaction_count", F.coalesce("_rows", F.lit(0)))
    return add_time_of_day(add_amount_category(add_calendar_parts(flag_high_risk(flagged).drop("_busy", "_rows", "daily_transaction_count"))))


def build_fact(raw: DataFrame, run_at) -> DataFrame:
    """Fact rows of a stored raw feed: cleaned, staged, then enriched with lineage for ``run_at``."""
    return enrich_transactions(_stage_clean(raw, repeated_ids(raw)), run_at)


def _stage_clean(raw: DataFrame, repeated: DataFrame | None) -> DataFrame:
    with enough_partitions(raw.sparkSession, raw.count()):
        return stage_in_pieces(clean_rows(one_copy_each(raw, repeated)))


def load_fact(spark: SparkSession, data_dir: str, clock: Clock | None = None) -> tuple[DataFrame, Clock]:
    """The fact of a data folder's feed and the clock it was built with.

    Without a given clock, the feed's clock is observed while repeated ids are looked for:
    the two maxima ride along that job instead of costing a scan of their own, and
    a retried task cannot change a maximum.
    """
    raw = read_feed(spark, data_dir)
    if clock is not None:
        return build_fact(raw, clock.run_at), clock
    observed = Observation("feed_clock")
    seen = raw.select("transaction_id", "transaction_date", "transaction_timestamp").observe(observed, *_clock_columns())
    clean = _stage_clean(raw, repeated_ids(seen))
    metrics = observed.get
    clock = _clock_of(metrics.get("as_of"), metrics.get("now"))
    return enrich_transactions(clean, clock.run_at), clock
