"""The batch job: landing files in, partitioned fact and daily summaries out.

A run reads the landing files with the declared schema, deduplicates once and stores the
kept copies (with their copy counts and validity) in the ranges that the running totals need. That
cuts the lineage: the counters come from one narrow aggregate over it, and the enrichment's
branches re-read files instead of recomputing the deduplicating shuffle, so a lost
executor costs a re-read, not a rerun. The ranges follow the date, so the fact is written by
year/month/day as it comes from them: each day gets few, evenly sized files even when one
day is much larger than the others. The stored copies are then removed, and the summaries
are computed from the written fact.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import job_id
from ledgerflow.operators import cleaning, summaries
from ledgerflow.operators.enrichment import add_calendar_parts, enrich_transactions, stage_in_pieces
from ledgerflow.plans.inputs import repeated_ids, stage_keys
from ledgerflow.schemas import FACT_SCHEMA, FEED_COLUMNS
from ledgerflow.session import enough_partitions, small_reads, working_tables
from ledgerflow.sources.files import check_format, read_landing, rebalanced, write_csv, write_json, write_parquet

log = logging.getLogger(__name__)

FACT_PARTITIONS = ("year", "month", "day")
CUSTOMER_SUMMARY_PARTITIONS = ("year", "month")
MERCHANT_SUMMARY_PARTITIONS = ("transaction_date",)
# Day number of rows without a date.
NO_DAY = -(2**31)


@dataclass(frozen=True)
class Layout:
    """Where a run publishes its tables, below one root folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/transactions"

    @property
    def customer_summary(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def merchant_summary(self) -> str:
        return f"{self.root}/merchant_summary"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def stage_deduplicated(raw: DataFrame, reread: bool = False) -> DataFrame:
    """One row per transaction id, stored in ranges of day, customer and time.

    It is the copy that stays, with parsed dates and times, its number of ``_copies`` and whether it is ``_valid``.
    ``reread`` tells that ``raw`` is cheap to read again. Then rows whose id occurs once go to their range directly.
    """
    winner = F.struct(*cleaning.copy_order(raw.columns))
    kept = [F.col("transaction_id") if c == "transaction_id" else F.col(f"_kept.{c}").alias(c) for c in FEED_COLUMNS]
    one_each = lambda rows: rows.groupBy("transaction_id").agg(F.max(winner).alias("_kept"), F.count(F.lit(1)).alias("_copies")).select(*kept, "_copies")
    repeated = repeated_ids(raw) if reread else None
    if repeated is None:
        rows = one_each(raw)
    else:
        same_id = F.xxhash64("transaction_id") == F.col("_id")
        once = raw.join(repeated, same_id, "left_anti").select(*FEED_COLUMNS, F.lit(1).cast("long").alias("_copies"))
        rows = once.unionByName(one_each(raw.join(repeated, same_id, "left_semi")))
    return stage_in_pieces(cleaning.parse_temporal(rows.withColumn("_valid", cleaning.is_valid_raw())))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact with its declared types, partition columns in table order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.fieldNames())


def write_fact(fact: DataFrame, path: str) -> None:
    """Write newly enriched rows, which come in ranges of dates, by year/month/day, replacing only their days."""
    write_parquet(fact, path, partition_by=list(FACT_PARTITIONS))


def day_key(date) -> Column:
    """Days since 1970, with a number of its own for rows without a date."""
    return F.coalesce(F.unix_date(date), F.lit(NO_DAY))


def month_key() -> Column:
    """One number for each (year, month), -1 for rows without a date."""
    return F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(-1))


def replace_partitions(new: DataFrame, path: str, partition_by: tuple[str, ...], scope: Column, source: DataFrame | None = None,
                       dealt: bool = False) -> None:
    """Make the stored partitions for which ``scope`` holds equal to ``new``, those without new rows included.

    A dynamic overwrite only replaces partitions that get rows. The others in scope get a file without
    rows in place of theirs. ``scope`` is a condition on the partition columns, so only their folders are read.
    ``source`` has rows for the same partitions as ``new`` and is cheaper to list them from. Rows that come
    ``dealt`` by partition already are written as they come.
    """
    spark = new.sparkSession
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = None
    emptied = stored.where(scope).select(*partition_by).subtract((source or new).select(*partition_by)).collect() if stored else []
    write_parquet(new if dealt else rebalanced(new, partition_by), path, partition_by=list(partition_by))
    for row in emptied:
        folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in partition_by)
        nothing = stored.drop(*partition_by).limit(0)
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{folder}")


def on_days(days: list[int]) -> Column:
    """Whether a stored fact row's partition is one of ``days`` (see :func:`day_key`); only their folders are read."""
    return day_key(F.make_date("year", "month", "day")).isin(days)


def replace_days(fact: DataFrame, layout: Layout, days: list[int], dates: DataFrame) -> None:
    """Make the stored fact of ``days`` (see :func:`day_key`) equal to ``fact``, then both summaries.

    ``fact`` comes in ranges of dates or in files of their day, and ``dates`` has the ``transaction_date`` of its rows.
    """
    replace_partitions(fact, layout.fact, FACT_PARTITIONS, on_days(days), add_calendar_parts(dates), dealt=True)
    refresh_summaries(fact.sparkSession, layout, days)


def refresh_summaries(spark: SparkSession, layout: Layout, days: list[int]) -> None:
    """Rebuild the summary partitions that hold ``days`` from the stored fact; the others stay as they are."""
    stored = read_fact(spark, layout.fact)
    dates = [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in days if d != NO_DAY]
    in_months = month_key().isin(sorted({d.year * 12 + d.month for d in dates} | ({-1} if NO_DAY in days else set())))
    months, rows = stored.where(in_months), stored.where(on_days(days))
    customers = summaries.customer_daily_summary(months, by_date=True)
    replace_partitions(customers, layout.customer_summary, CUSTOMER_SUMMARY_PARTITIONS, in_months, months, dealt=True)
    in_days = day_key("transaction_date").isin(days)
    replace_partitions(summaries.merchant_daily_summary(rows), layout.merchant_summary, MERCHANT_SUMMARY_PARTITIONS, in_days, rows)


def read_customer_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.customer_summary).select(*summaries.CUSTOMER_SUMMARY_COLUMNS)


def read_merchant_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.merchant_summary).select(*summaries.MERCHANT_SUMMARY_COLUMNS)


def run_etl(spark: SparkSession, source: str, root: str, run_at, fmt: str = "csv", with_summaries: bool = True,
            warehouse: dict | None = None) -> DataFrame:
    """Run the whole batch job, log its statistics and return them as one row.

    Days without rows in ``source`` stay as they are stored, in the fact and in the summaries.
    ``warehouse``, when given, holds ``url`` and ``properties`` of a database that receives
    the conformed fact (see :func:`ledgerflow.operators.warehouse.conform_fact_table`).
    """
    check_format(fmt)
    started = time.perf_counter()
    layout = Layout(root)
    label = spark.range(1).select(job_id(run_at)).first()[0]
    landed, reread = read_landing(spark, source, fmt), fmt == "parquet"
    with working_tables(spark), enough_partitions(spark, landed.count() if reread else 0):
        staged = stage_deduplicated(landed, reread)
        stats = cleaning.count_cleaned(staged).first().asDict()
        clean = cleaning.finish_rows(staged.where("_valid").drop("_copies", "_valid"))
        write_fact(enrich_transactions(clean, run_at), layout.fact)
        days = [row[0] for row in clean.select(day_key("transaction_date")).distinct().collect()]
    fact = read_fact(spark, layout.fact).where(on_days(days))
    written = fact.count()
    if with_summaries:
        with enough_partitions(spark, written):
            refresh_summaries(spark, layout, days)
    if warehouse:
        from ledgerflow.operators.warehouse import conform_fact_table
        from ledgerflow.sources.jdbc import write_jdbc

        write_jdbc(conform_fact_table(fact, run_at), warehouse["url"], "transactions_fact",
                   warehouse.get("properties"))
    duration = time.perf_counter() - started
    row = {
        "etl_job_id": label,
        **stats,
        "records_written": written,
        "duration_seconds": float(duration),
        "records_per_second": float(stats["records_read"] / duration) if duration > 0 else None,
    }
    log.info("batch run finished: %s", row)
    schema = (
        "etl_job_id string, records_read bigint, duplicates_removed bigint, invalid_records bigint, "
        "records_after_cleaning bigint, records_written bigint, duration_seconds double, records_per_second double"
    )
    return spark.createDataFrame([row], schema)


def rerun_dates(spark: SparkSession, source: str, root: str, dates, run_at, fmt: str = "parquet") -> DataFrame:
    """Recompute the fact rows of ``dates`` from the landing files and replace only their days.

    All copies of every transaction that any row dates to one of ``dates`` are read, so that a copy
    that moved to another date counts too. The customer-summary months and merchant-summary dates are then
    rebuilt from the stored fact. Returns the stored fact afterwards.
    """
    layout = Layout(root)
    texts = sorted({str(d) for d in dates})
    feed = read_landing(spark, source, fmt)
    days = [(dt.date.fromisoformat(t) - dt.date(1970, 1, 1)).days for t in texts]
    ids = feed.filter(F.col("transaction_date").isin(texts)).select(F.xxhash64("transaction_id").alias("_id")).distinct()
    with working_tables(spark), small_reads(spark):
        # Ids of equal hash bring all their copies, so those of other dates drop out below.
        copies = feed.join(stage_keys(ids), F.xxhash64("transaction_id") == F.col("_id"), "left_semi")
        clean = cleaning.clean_transactions(copies).filter(day_key("transaction_date").isin(days))
        staged = stage_in_pieces(clean)
        replace_days(enrich_transactions(staged, run_at), layout, days, staged)
    return read_fact(spark, layout.fact)


def reconcile_summaries(fact: DataFrame, customer_summary: DataFrame, merchant_summary: DataFrame) -> DataFrame:
    """Per business date (NULL included): row and amount totals of the three tables and
    whether they agree. Each side is reduced to one row per date before the union."""
    zero = F.lit(0).cast("long")
    money_zero = F.lit(0).cast("decimal(25,2)")

    def side(df, rows, amount, prefix):
        agg = df.groupBy("transaction_date").agg(rows.alias("_r"), F.sum(amount).alias("_a"))
        cols = {f"{p}_rows": zero for p in ("fact", "customer", "merchant")}
        cols.update({f"{p}_amount": money_zero for p in ("fact", "customer", "merchant")})
        cols[f"{prefix}_rows"] = F.col("_r").cast("long")
        cols[f"{prefix}_amount"] = F.coalesce(F.col("_a"), money_zero).cast("decimal(25,2)")
        return agg.select("transaction_date", *[v.alias(k) for k, v in cols.items()])

    sides = side(fact, F.count(F.lit(1)), "amount", "fact").unionByName(
        side(customer_summary, F.sum("transaction_count"), "total_amount", "customer")
    ).unionByName(side(merchant_summary, F.sum("transaction_count"), "total_revenue", "merchant"))
    names = ["fact_rows", "fact_amount", "customer_rows", "customer_amount", "merchant_rows", "merchant_amount"]
    out = sides.groupBy("transaction_date").agg(*[F.sum(n).alias(n) for n in names])
    out = out.select(
        "transaction_date",
        *[F.col(n).cast("long" if n.endswith("rows") else "decimal(25,2)").alias(n) for n in names],
    )
    balanced = (
        (F.col("fact_rows") == F.col("customer_rows"))
        & (F.col("fact_rows") == F.col("merchant_rows"))
        & (F.col("fact_amount") == F.col("customer_amount"))
        & (F.col("fact_amount") == F.col("merchant_amount"))
    )
    return out.withColumn("balanced", balanced).orderBy(F.col("transaction_date").asc_nulls_first())


def export_fact(fact: DataFrame, path: str, fmt: str = "csv", codec: str = "gzip") -> None:
    """Export the fact as compressed CSV (with a header) or JSON Lines under year/month/day folders.

    Newly enriched rows come in ranges of dates and stored ones in files of their day, so few files result for each day.
    """
    check_format(fmt)
    writer = {"csv": write_csv, "json": write_json, "parquet": write_parquet}[fmt]
    writer(fact, path, partition_by=list(FACT_PARTITIONS), codec=codec)


def read_exported_fact(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """An exported fact read back with the fact's schema."""
    reader = spark.read.schema(FACT_SCHEMA)
    if fmt == "csv":
        # Compressed files are read whole anyway, so text with line breaks costs nothing.
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # NULL is written as nothing and empty text as a pair of quotes. A marker that no text holds
        # keeps the reader from taking both for NULL.
        reader = reader.option("nullValue", "\0")
    return reader.format(fmt).load(path).select(*FACT_SCHEMA.fieldNames())


def write_by_month(fact: DataFrame, path: str) -> None:
    """Store the fact, which comes in ranges of dates, by calendar month (half-open months; NULL dates in a NULL partition)."""
    write_parquet(fact, path, partition_by=["year", "month"])

