"""Warehouse table operations: conforming rows to table definitions, checking constraints,
insert-if-absent seeding, latest-version dimension upserts, and compaction.

File tables enforce no constraints, so the warehouse's primary keys, NOT NULL columns,
text lengths and decimal ranges are checked as data: one aggregate per table counts the
violations of every rule in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_timestamp_literal
from ledgerflow.operators.enrichment import stage_in_ranges
from ledgerflow.schemas import CUSTOMER_DIM_SCHEMA, MERCHANT_DIM_SCHEMA, TXN_TYPE_SCHEMA, WAREHOUSE_FACT_COLUMNS
from ledgerflow.session import new_run_dir


@dataclass(frozen=True)
class TableRules:
    """What a warehouse table definition promises about its rows."""

    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)


# Rules of the warehouse table definitions: primary key, NOT NULL columns, VARCHAR(n)
# lengths and DECIMAL(p, s) columns.
WAREHOUSE_RULES = {
    "transactions_fact": TableRules(
        key=("transaction_id",),
        not_null=("transaction_id", "transaction_date", "transaction_timestamp", "customer_id", "transaction_type",
                  "amount", "status", "year", "month", "day"),
        max_length={"transaction_id": 50, "customer_id": 50, "transaction_type": 50, "currency": 3, "status": 20,
                    "merchant_id": 50, "merchant_name": 255, "merchant_category": 100, "country": 3, "channel": 20,
                    "card_type": 20, "amount_category": 20, "time_of_day": 20, "etl_job_id": 100},
        decimals={"amount": (15, 2), "daily_cumulative_amount": (15, 2)},
    ),
    "customers_dim": TableRules(
        key=("customer_id",),
        not_null=("customer_id",),
        max_length={"customer_id": 50, "first_name": 100, "last_name": 100, "email": 255, "phone": 50, "country": 3,
                    "city": 100, "account_type": 20},
        decimals={"risk_score": (5, 2)},
    ),
    "merchants_dim": TableRules(
        key=("merchant_id",),
        not_null=("merchant_id",),
        max_length={"merchant_id": 50, "merchant_name": 255, "category": 100, "country": 3},
    ),
    "daily_transaction_summary": TableRules(
        key=("customer_id", "transaction_date"),
        not_null=("customer_id", "transaction_date", "year", "month", "day"),
        max_length={"customer_id": 50},
        decimals={"total_amount": (15, 2), "avg_amount": (15, 2), "min_amount": (15, 2), "max_amount": (15, 2)},
    ),
    "merchant_daily_summary": TableRules(
        key=("merchant_id", "transaction_date"),
        not_null=("merchant_id", "transaction_date"),
        max_length={"merchant_id": 50, "merchant_name": 255, "merchant_category": 100},
        decimals={"total_revenue": (15, 2), "avg_transaction": (15, 2)},
    ),
}


def conform_fact_table(fact: DataFrame, load_time) -> DataFrame:
    """Fact rows shaped to the warehouse transaction table: its column order and types,
    running totals at cents, and the table's defaults for missing values. No row is dropped."""
    now = as_timestamp_literal(load_time)
    conformed = {
        "amount": F.col("amount").cast("decimal(15,2)"),
        "currency": F.coalesce(F.col("currency"), F.lit("EUR")),
        "is_fraudulent": F.coalesce(F.col("is_fraudulent"), F.lit(False)),
        "is_high_risk": F.coalesce(F.col("is_high_risk"), F.lit(False)),
        "daily_transaction_count": F.col("daily_transaction_count").cast("int"),
        "daily_cumulative_amount": F.round(F.col("daily_cumulative_amount"), 2).cast("decimal(15,2)"),
        "etl_processed_timestamp": F.coalesce(F.col("etl_processed_timestamp"), now),
    }
    return fact.select(*[conformed.get(c, F.col(c)).alias(c) for c in WAREHOUSE_FACT_COLUMNS])


def check_constraints(tables: dict[str, DataFrame], rules: dict[str, TableRules] | None = None) -> DataFrame:
    """One row per table and rule with its violation count, zero counts included.

    primary_key counts rows minus distinct keys among rows with a complete key; the other
    rules count offending rows. A DECIMAL(p, s) value breaks its range when, rounded to s
    places, its absolute value reaches 10^(p - s).
    """
    rules = rules or WAREHOUSE_RULES
    parts = []
    for name, df in tables.items():
        r = rules[name]
        key_present = None
        for k in r.key:
            c = F.col(k).isNotNull()
            key_present = c if key_present is None else key_present & c
        keyed = df.filter(key_present)
        key_dupes = keyed.groupBy(*r.key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")
        )
        parts.append(key_dupes.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
        checks = {}
        for c in r.not_null:
            checks[f"not_null:{c}"] = F.count_if(F.col(c).isNull())
        for c, n in r.max_length.items():
            checks[f"max_length:{c}"] = F.count_if(F.length(c) > n)
        for c, (p, s) in r.decimals.items():
            limit = F.lit(10 ** (p - s)).cast("decimal(38,0)")
            checks[f"decimal_range:{c}"] = F.count_if(F.abs(F.round(F.col(c).cast("decimal(38,10)"), s)) >= limit)
        if checks:
            counts = df.agg(*[v.cast("long").alias(f"_c{i}") for i, v in enumerate(checks.values())])
            rules_as_rows = F.explode(
                F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_c{i}").alias("violations"))
                          for i, n in enumerate(checks)])
            )
            parts.append(counts.select(rules_as_rows.alias("_r")).select(
                F.lit(name).alias("table_name"), "_r.rule", "_r.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Existing rows unchanged plus one incoming row per key not yet present.

    Incoming rows of one new key are reduced to one deterministically (the greatest row);
    applying the same rows again changes nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in incoming.columns if c not in keys]
    one_each = incoming.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row")).select(*keys, "_row.*")
    new = one_each.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def seed_transaction_types(existing: DataFrame, seed: DataFrame) -> DataFrame:
    """Add seed rows whose transaction_type is not present yet."""
    return insert_if_absent(existing.select(*TXN_TYPE_SCHEMA.fieldNames()), seed.select(*TXN_TYPE_SCHEMA.fieldNames()),
                            "transaction_type")


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str, version: str, run_at) -> DataFrame:
    """One row per ``key``: the version with the greatest ``version`` among the stored row and
    the incoming rows; a stored row wins a tie. ``created_at`` is kept from the stored row,
    or set to ``run_at`` for a new key. One aggregate, combined map-side per key."""
    columns = stored.columns
    values = [c for c in columns if c not in (key, version, "created_at")]
    stored_side = stored.select(key, version, F.lit(1).alias("_stored"), *values, "created_at")
    incoming_side = incoming.select(
        key, version, F.lit(0).alias("_stored"), *[F.col(c) for c in values], F.lit(None).cast("timestamp").alias("created_at")
    )
    both = stored_side.unionByName(incoming_side)
    best = both.groupBy(key).agg(
        F.max(F.struct(version, "_stored", *values)).alias("_best"),
        F.max("created_at").alias("_created"),
    )
    return best.select(
        key,
        *[F.col(f"_best.{c}").alias(c) for c in values],
        F.coalesce(F.col("_created"), as_timestamp_literal(run_at)).alias("created_at"),
        F.col(f"_best.{version}").alias(version),
    ).select(*columns)


def load_customer_dim(stored: DataFrame, export: DataFrame, run_at) -> DataFrame:
    """Merge a customer export into the customer dimension; risk scores half-up to cents."""
    incoming = export.withColumn("risk_score", F.col("risk_score").try_cast("decimal(5,2)"))
    return upsert_latest(stored.select(*CUSTOMER_DIM_SCHEMA.fieldNames()), incoming, "customer_id", "updated_at", run_at)


def load_merchant_dim(stored: DataFrame, export: DataFrame, run_at) -> DataFrame:
    """Merge a merchant export into the merchant dimension; values are kept as exported."""
    return upsert_latest(stored.select(*MERCHANT_DIM_SCHEMA.fieldNames()), export, "merchant_id", "updated_at", run_at)


def version_history(stored: DataFrame, incoming: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """Every version of each ``key`` with its period: ``valid_from`` to ``valid_to`` (exclusive; NULL for the latest).

    ``stored`` is an earlier history, ``incoming`` holds rows with their ``version`` time. Rows equal in key
    and version count once, so the order and the pieces in which rows arrive do not matter. A late version
    takes its place and shortens the one before. Copies are reduced before the versions of a key are ordered.
    """
    values = [c for c in incoming.columns if c not in (key, version)]
    incoming = incoming.select(key, *values, F.col(version).alias("valid_from"))
    both = incoming.unionByName(stored.select(incoming.columns))
    rows = both.groupBy(key, "valid_from").agg(F.max(F.struct(*values)).alias("_row")).select(key, "_row.*", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return rows.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())


def customer_history(stored: DataFrame | None, export: DataFrame) -> DataFrame:
    """All versions of the customers in ``stored`` (None at first) and ``export``; risk scores half-up to cents."""
    incoming = export.withColumn("risk_score", F.col("risk_score").try_cast("decimal(5,2)"))
    return version_history(_or_none(stored, incoming), incoming, "customer_id")


def merchant_history(stored: DataFrame | None, export: DataFrame) -> DataFrame:
    """All versions of the merchants in ``stored`` (None at first) and ``export``."""
    return version_history(_or_none(stored, export), export, "merchant_id")


def _or_none(stored: DataFrame | None, export: DataFrame) -> DataFrame:
    return export.withColumnRenamed("updated_at", "valid_from").limit(0) if stored is None else stored


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` in place of its present rows, and return what was stored.

    The rows are written to a folder of their own first. Only then is the table pointed at it, so readers
    see the old rows until the new ones are complete, and ``df`` may itself read the table.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'warehouse')}/{name}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")
    return spark.read.parquet(path)


def _in_files(df: DataFrame, parts: list[str], order: list[Column], rows_per_file: int) -> DataFrame:
    """Rows with the number of their ``_file`` within their partition, by their place in ``order``.

    Rows are numbered while they are stored in sorted ranges; what a partition has in the ranges before is then added.
    """
    # Rows alike in the sort columns are told apart by their hash, so that they can spread over ranges.
    ranged = stage_in_ranges(df, [*[F.col(c).asc_nulls_first() for c in parts], *order, F.xxhash64(*df.columns)],
                             _row=F.monotonically_increasing_id())
    # Ranges follow the partitions, so a partition lies in few ranges and one row for each place is a small table.
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    places = ranged.groupBy("_key", "_piece").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    places = places.select("_key", "_piece", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = ranged.join(F.broadcast(places), ["_key", "_piece"])
    return numbered.withColumn("_file", F.floor((F.col("_row") + F.col("_shift")) / rows_per_file)).select(*df.columns, "_file")


def cluster_and_compact(df: DataFrame, path: str, sort_by, partition_by=(), rows_per_file: int = 1_000_000,
                        descending: bool = True) -> None:
    """Rewrite rows into few files per partition, sorted within each file.

    A partition of n rows gets ceil(n / rows_per_file) files, each a range of ``sort_by`` and each
    dealt to a task of its own, so neither a large partition nor a table without any lands in one task.
    Only rows of partitions with several files are put in ranges for it; the others are shuffled once.
    The copy goes to ``path``; the source is only read.
    """
    sort_by = [sort_by] if isinstance(sort_by, str) else list(sort_by)
    parts = list(partition_by)
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in sort_by]
    # A number for each partition, NULL values included. Two partitions that share one only cost a file.
    df, columns = df.withColumn("_key", F.xxhash64(F.lit(0), *parts)), df.columns
    large = [row[0] for row in df.groupBy("_key").count().where(F.col("count") > rows_per_file).collect()]
    dealt = df.where(~F.col("_key").isin(large)).withColumn("_file", F.lit(0).cast("long"))
    if large:
        dealt = dealt.unionByName(_in_files(df.where(F.col("_key").isin(large)), parts, order, rows_per_file))
    laid_out = dealt.repartition("_key", "_file").sortWithinPartitions(*parts, "_file", *order).select(*columns)
    writer = laid_out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
