"""Which stored days the rows of every landing file reached, so that a bad file can be traced and undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date
from ledgerflow.operators.cleaning import REQUIRED_FIELDS, is_valid_raw


def data_lineage(raw: DataFrame) -> DataFrame:
    """What became of the rows of each landing file, counted by outcome.

    ``LOADED`` rows are in the fact, on ``transaction_date``. ``REJECTED`` rows were kept for their transaction but fail
    a validity rule. ``REPLACED`` rows gave way to another copy, which came with ``kept_file``. Each row of
    ``raw`` counts once. Copies are combined by file before they are compared, so neither a transaction
    repeated endlessly nor the rows without an id gather in one task.
    """
    tested = [c for c in REQUIRED_FIELDS if c != "transaction_id"]
    copies = raw.groupBy("transaction_id", "source_file").agg(F.count("*").alias("copies"), F.max(F.struct(*tested)).alias("best"))
    kept = copies.groupBy(F.col("transaction_id").alias("kept_id")).agg(F.max(F.struct("source_file", "best")).alias("kept"))
    traced = copies.join(kept, F.col("transaction_id").eqNullSafe(F.col("kept_id"))).select(
        "source_file", "transaction_id", "copies", F.col("kept.source_file").alias("kept_file"), "kept.best.*")

    own = F.col("source_file").eqNullSafe(F.col("kept_file"))
    outcome = lambda name, file, day, rows: F.struct(
        F.lit(name).alias("outcome"), file.cast("string").alias("kept_file"), day.cast("date").alias("transaction_date"), rows.cast("long").alias("rows"))
    replaced = outcome("REPLACED", F.col("kept_file"), F.lit(None), F.col("copies") - own.cast("int"))
    valid = F.coalesce(is_valid_raw(), F.lit(False))
    stayed = F.when(valid, outcome("LOADED", F.lit(None), parse_date("transaction_date"), own)).otherwise(outcome("REJECTED", F.lit(None), F.lit(None), own))
    counted = traced.select("source_file", F.inline(F.array(replaced, stayed))).where("rows > 0")
    return counted.groupBy("source_file", "outcome", "kept_file", "transaction_date").agg(F.sum("rows").alias("row_count"))
