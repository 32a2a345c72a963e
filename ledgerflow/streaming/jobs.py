"""Streaming jobs over fact rows or raw landing files.

* :func:`start_kpis` keeps the dashboard figures current: every micro-batch adds its rows, and
  the customers and merchants that Spark's state store sees for the first time, to the
  totals of the batch before, so distinct counts stay exact and no batch is read twice.
* :func:`start_hourly_activity` is Spark's own event-time window aggregation with a
  watermark, in update mode; each batch stores the windows it changed.
* :func:`start_ingest` deduplicates and cleans landing files as they arrive: the latest
  copy of each transaction id wins by landing file, whatever order batches arrive in.
* :func:`start_fraud_alerts` emits one alert per fraudulent transaction id, the first
  time a valid fraudulent copy lands.
* :func:`start_customer_daily_summary` keeps the customer daily summary current,
  including late rows for old dates, with no watermark and no dropped rows.

All outputs go through :mod:`ledgerflow.streaming.batches`, so a retried batch replaces
its own output, and the streaming checkpoint records progress for restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.columns import mean_double, mean_to_cents
from ledgerflow.operators import cleaning
from ledgerflow.plans.incremental import keep_latest, latest_copies
from ledgerflow.plans.inputs import repeated_ids, stage, stage_keys
from ledgerflow.schemas import FEED_COLUMNS, FEED_SCHEMA
from ledgerflow.session import working_tables
from ledgerflow.sources.keyed_table import KeyedTable
from ledgerflow.streaming.batches import BATCH_COLUMN, latest_by_key, read_batches, write_batch

DEFAULT_TRIGGER = "30 seconds"


def _start(df: DataFrame, handler, checkpoint: str, trigger: str | None, available_now: bool, output_mode: str = "append"):
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


# Headline figures


_KPI_KEYS = ["kind", "status", "transaction_type", "transaction_date"]
_KPI_TOTALS = {"rows": F.sum, "total": F.sum, "fraud": F.sum, "high_risk": F.sum, "latest": F.max, "oldest": F.min, "last_file": F.max}
_KPIS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", T.DecimalType(25, 2)),
        T.StructField("fraud", T.LongType()),
        T.StructField("high_risk", T.LongType()),
        T.StructField("latest", T.TimestampType()),
        T.StructField("oldest", T.TimestampType()),
        T.StructField("last_file", T.StringType()),
    ]
)
_TRANSACTION = "transaction"


def _first_seen(stream: DataFrame, keys: list[str], **values) -> DataFrame:
    """The ``keys`` that this micro-batch brings for the first time, with aggregates of their rows so far.

    Spark's state store remembers every key and the time of its first batch, so earlier batches are not
    read again. A retried batch keeps its time. Rows of a key are combined before they are shuffled.
    """
    timed = stream.withColumn("_now", F.current_timestamp())
    seen = timed.groupBy(*keys).agg(F.min("_now").alias("_since"), *[v.alias(name) for name, v in values.items()])
    return seen.where(F.col("_since") == F.current_timestamp()).drop("_since")


def _kpi_batch(state: str, stored: Callable[[int], None] | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select(*_KPIS.fieldNames())
        if batch_id:
            before = batch.sparkSession.read.schema(_KPIS).parquet(f"{state}/totals/{BATCH_COLUMN}={batch_id - 1}")
            totals = totals.unionByName(before)
        merged = totals.groupBy(*_KPI_KEYS).agg(*[add(name).alias(name) for name, add in _KPI_TOTALS.items()])
        write_batch(merged.select(*[F.col(f.name).cast(f.dataType) for f in _KPIS.fields]), f"{state}/totals", batch_id)
        if stored:
            stored(batch_id)

    return handle


def start_kpis(fact_stream: DataFrame, state: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
               available_now: bool = False, stored: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keep the headline KPIs and the status, type and daily breakdowns current.

    Each batch stores the totals after it: those of the batch before, plus its own rows. So a batch reads its own
    rows and one small table, however many came before, and the figures of every batch stay readable.
    ``stored`` is called with a batch's number once its totals are written and before its progress is saved.
    """
    rows = fact_stream.select(
        F.lit(_TRANSACTION).alias("kind"), "status", "transaction_type", "transaction_date", F.lit(1).cast("long").alias("rows"),
        F.col("amount").cast("decimal(25,2)").alias("total"), F.col("is_fraudulent").cast("long").alias("fraud"),
        F.col("is_high_risk").cast("long").alias("high_risk"), F.col("transaction_timestamp").alias("latest"),
        F.col("transaction_timestamp").alias("oldest"), F.col("source_file").alias("last_file"),
    )
    ids = F.explode(F.array(*[F.struct(F.lit(name).alias("kind"), F.col(name).alias("id")) for name in ("customer_id", "merchant_id")]))
    ids = fact_stream.select(ids.alias("_id")).select("_id.kind", "_id.id").where("id IS NOT NULL")
    new = _first_seen(ids, ["kind", "id"]).select("kind", F.lit(1).cast("long").alias("rows"))
    both = rows.unionByName(new, allowMissingColumns=True)
    return _start(both, _kpi_batch(state, stored), checkpoint, trigger, available_now, output_mode="update")


def _kpi_totals(spark: SparkSession, state: str) -> DataFrame:
    """The totals after the last stored batch."""
    batches = read_batches(spark, f"{state}/totals", _KPIS)
    last = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    return batches.where(F.col(BATCH_COLUMN) == F.lit(last))


def kpi_history(spark: SparkSession, state: str) -> DataFrame:
    """The KPI row after every stored batch, with ``batch_id`` and ``last_file``, the greatest landing file so far."""
    return _kpi_rows(read_batches(spark, f"{state}/totals", _KPIS).groupBy(BATCH_COLUMN), BATCH_COLUMN, "last_file")


def current_kpis(spark: SparkSession, state: str) -> DataFrame:
    """The KPI row over every batch stored so far."""
    return _kpi_rows(_kpi_totals(spark, state).groupBy())


def _kpi_rows(groups: GroupedData, *others: str) -> DataFrame:
    transaction, completed = F.col("kind") == _TRANSACTION, F.col("status") == "COMPLETED"
    count = lambda value, where: F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0)).cast("long")
    totals = groups.agg(
        count("rows", transaction).alias("total_transactions"),
        F.sum(F.when(completed, F.col("total"))).alias("_completed_total"),
        count("rows", completed).alias("_completed_rows"),
        count("fraud", transaction).alias("fraud_count"),
        count("high_risk", transaction).alias("high_risk_count"),
        F.max("latest").alias("latest_transaction"),
        F.min("oldest").alias("oldest_transaction"),
        count("rows", F.col("kind") == "customer_id").alias("unique_customers"),
        count("rows", F.col("kind") == "merchant_id").alias("unique_merchants"),
        F.max("last_file").alias("last_file"),
    )
    return totals.select(
        *others,
        "total_transactions",
        F.col("_completed_total").cast("decimal(15,2)").alias("total_amount"),
        mean_to_cents("_completed_total", "_completed_rows").cast("decimal(10,2)").alias("avg_amount"),
        "fraud_count",
        "high_risk_count",
        "latest_transaction",
        "oldest_transaction",
        "unique_customers",
        "unique_merchants",
    )


def _volume_by(spark: SparkSession, state: str, column: str) -> DataFrame:
    rows = _kpi_totals(spark, state).where(F.col("kind") == _TRANSACTION)
    return rows.groupBy(column).agg(F.sum("rows").cast("long").alias("count"), F.sum("total").cast("decimal(25,2)").alias("total_amount"))


def current_volume_by_status(spark: SparkSession, state: str) -> DataFrame:
    return _volume_by(spark, state, "status").orderBy(F.col("count").desc(), "status")


def current_volume_by_type(spark: SparkSession, state: str) -> DataFrame:
    mean = mean_to_cents("total_amount", "count").cast("decimal(10,2)").alias("avg_amount")
    return _volume_by(spark, state, "transaction_type").select("transaction_type", "count", mean).orderBy(F.col("count").desc(), "transaction_type")


def current_recent_daily_volume(spark: SparkSession, state: str, n: int = 7) -> DataFrame:
    days = _volume_by(spark, state, "transaction_date").where("transaction_date IS NOT NULL").withColumnRenamed("total_amount", "total")
    return days.orderBy(F.col("transaction_date").desc()).limit(n)


# Hourly activity


_HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(25, 2)),
        T.StructField("fraud_alerts", T.LongType()),
        T.StructField("failed_transactions", T.LongType()),
    ]
)


def start_hourly_activity(fact_stream: DataFrame, state: str, checkpoint: str, slide: str = "1 hour",
                          lateness: str = "60 days", trigger: str | None = DEFAULT_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """One-hour event-time windows every ``slide``; rows later than ``lateness`` behind the
    newest event may be dropped once their windows are final, never counted twice."""
    windows = (
        fact_stream.filter(F.col("transaction_timestamp").isNotNull())
        .withWatermark("transaction_timestamp", lateness)
        .groupBy(F.window("transaction_timestamp", "1 hour", slide).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.count_if(F.col("is_fraudulent")).alias("fraud_alerts"),
            F.count_if(F.col("status") == "FAILED").alias("failed_transactions"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *[f.name for f in _HOURLY.fields[2:]])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/windows", batch_id)

    return _start(windows, handle, checkpoint, trigger, available_now, output_mode="update")


def current_hourly_activity(spark: SparkSession, state: str) -> DataFrame:
    """The latest value of every window stored so far."""
    versions = read_batches(spark, f"{state}/windows", _HOURLY)
    latest = latest_by_key(versions, ["window_start"], [BATCH_COLUMN])
    return latest.select(
        "window_start", "window_end", "transaction_count", "total_amount",
        mean_double("total_amount", "transaction_count").alias("avg_amount"), "fraud_alerts", "failed_transactions",
    ).orderBy("window_start")


# Ingest of landing files


def read_landing_stream(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None,
                        glob: str | None = "transactions_*") -> DataFrame:
    """Landing files as a stream with the declared schema, oldest files first.

    CSV and JSON files get ``source_file`` from their name; Parquet files carry it.
    """
    reader = spark.readStream.format(fmt)
    schema = FEED_SCHEMA if fmt == "parquet" else T.StructType([f for f in FEED_SCHEMA.fields if f.name != "source_file"])
    reader = reader.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", f"{glob}.{fmt}" if fmt != "parquet" else glob)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    if fmt == "json":
        reader = reader.option("multiLine", True)
    df = reader.load(path)
    if fmt != "parquet":
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df.select(*FEED_COLUMNS)


_REJECTED = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def start_ingest(feed_stream: DataFrame, state: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False) -> StreamingQuery:
    """Deduplicate and clean landing rows as they arrive.

    Each batch keeps, per transaction id, its greatest copy (by landing file, then the
    other columns) and compares it with the copy stored before, for which only the hash buckets of the
    batch's ids are read. Winners are upserted, and every row that loses or fails validation goes to the
    quarantine with its reason.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with working_tables(spark):
            rows = batch.select(*FEED_COLUMNS)
            repeated = repeated_ids(rows)
            changed, before, late = keep_latest(latest_copies(spark, state), rows, batch_id, repeated)
            # Quarantine: batch rows that are not the stored winner, then winners that fail validation. Only ids with
            # several copies have such rows.
            several, stored = rows, changed.select(*FEED_COLUMNS)
            if repeated is not None:
                copied = stage_keys(repeated.unionByName(late.select(F.xxhash64("transaction_id").alias("_id"))))
                several, stored = (df.join(copied, F.xxhash64("transaction_id") == F.col("_id"), "left_semi") for df in (several, stored))
            losers = several.exceptAll(stored).withColumn("reason", F.lit("DUPLICATE"))
            invalid = changed.withColumn("reason", cleaning.rejection_reason()).filter(F.col("reason").isNotNull())
            # A valid copy stored earlier and now displaced leaves the clean table: quarantine it too.
            displaced = (
                before.join(late, "transaction_id", "left_anti")
                .filter(cleaning.is_valid_raw())
                .withColumn("reason", F.lit("DUPLICATE"))
            )
            write_batch(losers.unionByName(invalid).unionByName(displaced), f"{state}/quarantine", batch_id)

    return _start(feed_stream, handle, checkpoint, trigger, available_now)


def current_clean_transactions(spark: SparkSession, state: str) -> DataFrame:
    """The clean table: the latest stored copy of each id, through the cleaning rules."""
    return cleaning.clean_rows(latest_copies(spark, state).current().select(*FEED_COLUMNS))


def current_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state}/quarantine", _REJECTED)


# Fraud alerts


_ALERTS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def start_fraud_alerts(feed_stream: DataFrame, state: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                       available_now: bool = False) -> StreamingQuery:
    """Append one alert per transaction id, from its first valid fraudulent copy to land.

    Only ids with an alert are remembered, in Spark's state store; earlier alerts are not read again.
    """
    fields = [f.name for f in _ALERTS.fields if f.name not in ("transaction_id", "source_file")]
    valid = cleaning.clean_rows(feed_stream).filter(F.col("is_fraudulent"))
    new = _first_seen(valid, ["transaction_id"], alert=F.min(F.struct("source_file", *fields)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/alerts", batch_id)

    return _start(new.select("transaction_id", "alert.*").select(*_ALERTS.fieldNames()), handle, checkpoint, trigger, available_now, output_mode="update")


def current_fraud_alerts(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state}/alerts", _ALERTS).drop(BATCH_COLUMN)


# Customer daily summary


_DAY_TOTALS = {"rows": F.sum, "total": F.sum, "low": F.min, "high": F.max, "merchants": F.sum, "fraud": F.sum, "completed": F.sum, "failed": F.sum}
_DAYS = T.StructType(
    [
        T.StructField("day_key", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", T.DecimalType(25, 2)),
        T.StructField("low", T.DecimalType(15, 2)),
        T.StructField("high", T.DecimalType(15, 2)),
        T.StructField("merchants", T.LongType()),
        T.StructField("fraud", T.LongType()),
        T.StructField("completed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def _customer_days(spark: SparkSession, state: str) -> KeyedTable:
    """The totals of every customer-day so far. A day's rows only grow in number, so the greatest row is the latest."""
    return KeyedTable(spark, f"{state}/days", _DAYS, "day_key", ("rows",))


def start_customer_daily_summary(fact_stream: DataFrame, state: str, checkpoint: str,
                                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep the customer daily summary current as fact rows arrive, late rows included.

    Each batch adds its rows to the stored totals of their customer-days, for which it reads only the hash buckets of
    these days. Spark's state store remembers which merchants a customer-day has had, without a
    watermark, so distinct merchants stay exact and no row is ever dropped.
    """
    date = F.coalesce(F.col("transaction_date").cast("string"), F.lit(""))
    keyed = fact_stream.withColumn("day_key", F.concat_ws("|", date, "customer_id"))
    day = ["day_key", "customer_id", "transaction_date"]
    one = lambda condition: condition.cast("long")
    rows = keyed.select(
        *day, F.lit(1).cast("long").alias("rows"), F.col("amount").cast("decimal(25,2)").alias("total"), F.col("amount").alias("low"),
        F.col("amount").alias("high"), one(F.col("is_fraudulent")).alias("fraud"), one(F.col("status") == "COMPLETED").alias("completed"),
        one(F.col("status") == "FAILED").alias("failed"),
    )
    new = _first_seen(keyed.where("merchant_id IS NOT NULL"), [*day, "merchant_id"]).select(*day, F.lit(1).cast("long").alias("merchants"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        add_up = lambda totals: totals.groupBy(*day).agg(*[add(name).alias(name) for name, add in _DAY_TOTALS.items()])
        with working_tables(spark):
            days = _customer_days(spark, state)
            added = stage(add_up(batch), "added")
            totals = add_up(added.unionByName(days.find(added, batch_id)))
            days.add(totals.select(*[F.col(f.name).cast(f.dataType) for f in _DAYS.fields]), batch_id)

    return _start(rows.unionByName(new, allowMissingColumns=True), handle, checkpoint, trigger, available_now, output_mode="update")


def current_customer_daily_summary(spark: SparkSession, state: str) -> DataFrame:
    """The summary row of every customer-day stored so far."""
    d = F.col("transaction_date")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return _customer_days(spark, state).current().select(
        "customer_id", "transaction_date", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.col("rows").alias("transaction_count"), F.col("total").alias("total_amount"),
        mean_to_cents("total", "rows").cast("decimal(15,2)").alias("avg_amount"), F.col("low").alias("min_amount"),
        F.col("high").alias("max_amount"), count("merchants").alias("unique_merchants"), count("fraud").alias("fraud_count"),
        count("completed").alias("completed_count"), count("failed").alias("failed_count"),
    )
