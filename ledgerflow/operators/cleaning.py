"""Cleaning rules for the raw transaction feed.

The rules run in a fixed order: deduplicate, require the key fields, parse dates and
times, keep plausible amounts, fill optional values, and fix the money type. Deduplication
comes first, so an invalid late copy of a transaction displaces an earlier valid one.

Deduplication is an aggregate, not a window: the map side keeps one candidate per
transaction id and partition before the shuffle, so a hot key (all NULL ids form one group,
and repeated copies pile up on one id) never reaches a single task in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date, parse_timestamp, to_money
from ledgerflow.session import shuffle_partitions

REQUIRED_FIELDS = ("transaction_id", "customer_id", "amount", "transaction_date")
AMOUNT_CAP = 1_000_000
# Largest number of copies of one repeated row that a single task writes to the quarantine.
DUPLICATE_CHUNK_ROWS = 100_000

# Values that replace missing optional fields.
DEFAULTS = {
    "merchant_id": "UNKNOWN",
    "merchant_name": "UNKNOWN",
    "merchant_category": "UNKNOWN",
    "card_type": "UNKNOWN",
    "currency": "EUR",
    "is_fraudulent": False,
}


def copy_order(columns: list[str], key: str = "transaction_id", latest_by: str = "source_file") -> list[str]:
    """The columns that decide, in this order, which copy of a transaction is the greatest.

    After the landing file come the fields that every report reads, so that reports over different columns keep
    copies of equal validity, day, customer and amount.
    """
    first = [latest_by, *[c for c in REQUIRED_FIELDS if c != key]]
    return [c for c in first if c in columns] + [c for c in columns if c not in (key, *first)]


def dedupe_transactions(raw: DataFrame, key: str = "transaction_id", latest_by: str = "source_file") -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the copy with the greatest ``latest_by``.

    Rows tied on ``latest_by`` are resolved by comparing the remaining columns, so repeated
    runs keep the same copy. Rows are returned unchanged with the input's columns. All of them are
    compared and shuffled, so pass only those that are needed afterwards.
    """
    winner = F.struct(*copy_order(raw.columns, key, latest_by))
    kept = raw.groupBy(key).agg(F.max(winner).alias("_kept"))
    return kept.select(*[F.col(key) if c == key else F.col(f"_kept.{c}").alias(c) for c in raw.columns])


def require_fields(df: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Rows whose required fields are all present; empty text and NaN count as present."""
    cond = None
    for f in fields:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def parse_temporal(df: DataFrame) -> DataFrame:
    """Typed ``transaction_date`` and ``transaction_timestamp``; unparsable text becomes NULL."""
    parsed = {"transaction_date": parse_date, "transaction_timestamp": parse_timestamp}
    return df.withColumns({c: parse(c) for c, parse in parsed.items() if c in df.columns})


def amount_in_range(cap: float = AMOUNT_CAP) -> Column:
    """0 < amount <= cap. NULL and NaN amounts fail (NaN compares above every number)."""
    a = F.col("amount")
    return (a > 0) & (a <= cap) & ~F.isnan(a)


def keep_valid_amounts(df: DataFrame, cap: float = AMOUNT_CAP) -> DataFrame:
    """Rows with a positive amount no larger than ``cap``."""
    return df.filter(amount_in_range(cap))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace NULL optional values with their defaults; present values stay as they are."""
    defaults = DEFAULTS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})


def clean_rows(deduped: DataFrame, cap: float = AMOUNT_CAP) -> DataFrame:
    """Validation, parsing, defaults and the money type, applied to already deduplicated rows."""
    out = require_fields(deduped)
    out = parse_temporal(out)
    return finish_rows(keep_valid_amounts(out, cap))


def finish_rows(valid: DataFrame) -> DataFrame:
    """Defaults and the money type, for valid rows with parsed dates and times."""
    return fill_defaults(valid).withColumn("amount", to_money("amount"))


def clean_transactions(raw: DataFrame, cap: float = AMOUNT_CAP) -> DataFrame:
    """The feed's clean typed rows: one per surviving transaction id."""
    return clean_rows(dedupe_transactions(raw), cap)


def clean_copies(raw: DataFrame, some: DataFrame) -> DataFrame:
    """The clean rows of those transactions that have a copy in ``some``, rows of ``raw``.

    Only the ids of ``some`` are read for it, and only copies of these transactions are deduplicated. The copy that
    stays may itself not be in ``some``.
    """
    ids = some.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    return clean_transactions(raw.join(ids, "transaction_id", "left_semi"))


def is_valid_raw(cap: float = AMOUNT_CAP) -> Column:
    """True when a deduplicated raw row survives every cleaning rule."""
    cond = amount_in_range(cap)
    for f in REQUIRED_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond


def rejection_reason(cap: float = AMOUNT_CAP) -> Column:
    """The first validation rule a deduplicated raw row fails, or NULL when it passes."""
    missing = None
    for f in REQUIRED_FIELDS:
        c = F.col(f).isNull()
        missing = c if missing is None else missing | c
    a = F.col("amount")
    return (
        F.when(missing, "MISSING_FIELD")
        .when(a <= 0, "AMOUNT_NOT_POSITIVE")
        .when((a > cap) | F.isnan(a), "AMOUNT_OUT_OF_RANGE")
    )


def cleaning_stats(raw: DataFrame, cap: float = AMOUNT_CAP) -> DataFrame:
    """One row of counters: read, duplicates removed, invalid and kept rows.

    One aggregate over the few columns that the rules test: they also decide which copy stays (see :func:`copy_order`).
    """
    winner = F.max(F.struct("source_file", *[c for c in REQUIRED_FIELDS if c != "transaction_id"]))
    kept = raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies"), winner.alias("_kept")).select("transaction_id", "_copies", "_kept.*")
    return count_cleaned(kept.select("_copies", is_valid_raw(cap).alias("_valid")))


def count_cleaned(deduplicated: DataFrame) -> DataFrame:
    """The cleaning counters of deduplicated rows that hold their number of ``_copies`` and whether they are ``_valid``."""
    totals = deduplicated.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("records_read"),
        F.count(F.lit(1)).alias("_deduped"),
        F.count_if("_valid").alias("records_after_cleaning"),
    )
    return totals.select(
        "records_read",
        (F.col("records_read") - F.col("_deduped")).alias("duplicates_removed"),
        (F.col("_deduped") - F.col("records_after_cleaning")).alias("invalid_records"),
        "records_after_cleaning",
    )


def rejected_rows(raw: DataFrame, cap: float = AMOUNT_CAP, chunk_rows: int = DUPLICATE_CHUNK_ROWS) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it failed.

    DUPLICATE rows are the multiset difference between the feed and the kept copies, so
    of n identical copies exactly n - 1 are reported. Each distinct row's surplus is counted
    by one aggregate (+1 per feed row, -1 per kept copy, combined map-side). The surplus is
    then cut into chunks of at most ``chunk_rows`` copies, and the chunks are spread over the
    session's shuffle partitions before they are expanded, so a row repeated a huge number of
    times is written out by many tasks. The rest are kept copies that fail validation.
    """
    kept = dedupe_transactions(raw)
    cols = raw.columns
    signed = raw.withColumn("_v", F.lit(1)).unionByName(kept.withColumn("_v", F.lit(-1)))
    surplus = signed.groupBy(*cols).agg(F.sum("_v").alias("_surplus")).filter(F.col("_surplus") > 0)
    last_chunk = F.floor((F.col("_surplus") - 1) / chunk_rows)
    chunks = surplus.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk.cast("long"))))
    chunks = chunks.withColumn("_size", F.least(F.lit(chunk_rows).cast("long"), F.col("_surplus") - F.col("_chunk") * chunk_rows))
    # An explicit partition count: adaptive execution leaves it as it is instead of merging
    # the (small) chunk rows back into one task.
    spread = chunks.repartition(shuffle_partitions(raw.sparkSession), "_chunk", *cols)
    duplicates = spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_copy"))
    duplicates = duplicates.select(*cols, F.lit("DUPLICATE").alias("reason"))
    invalid = kept.withColumn("reason", rejection_reason(cap)).filter(F.col("reason").isNotNull())
    return duplicates.unionByName(invalid)
