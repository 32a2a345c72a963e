"""What each monthly load inserted, updated or deleted in the fact, for copies of it elsewhere.

The feed is read once and its rows are stored by landing month, so a run reads only its own. It looks up only the
transactions that its files name (:mod:`ledgerflow.sources.keyed_table`) and compares their clean rows before and after. Its changes form one partition of the change table, written last. A run that
broke off is repeated from the state before it and replaces whatever it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import cleaning
from ledgerflow.plans.incremental import keep_latest, latest_copies
from ledgerflow.plans.inputs import repeated_ids, stage_keys
from ledgerflow.plans.run_log import landing_month
from ledgerflow.schemas import FACT_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from ledgerflow.session import enough_partitions, new_run_dir, unsorted_writes, working_tables
from ledgerflow.sources.files import read_if_stored, write_parquet
from ledgerflow.sources.keyed_table import KeyedTable

VALUES = [c for c in FEED_COLUMNS if c not in ("transaction_id", "source_file")]
CHANGE_SCHEMA = T.StructType(
    [T.StructField("landing_month", T.StringType()), T.StructField("transaction_id", T.StringType()), T.StructField("change_type", T.StringType())]
    + [FACT_SCHEMA[c] for c in VALUES]
)


def compare_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(transaction_id, change_type, ...)`` of the clean rows that differ, with the new values, or for ``DELETE`` the old ones.

    Every column but ``source_file`` is compared; NULL equals NULL.
    """
    values = F.struct(*VALUES)
    both = before.select("transaction_id", values.alias("old")).join(after.select("transaction_id", values.alias("new")), "transaction_id", "full")
    kind = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select("transaction_id", kind.alias("change_type"), F.coalesce("new", "old").alias("row")).select("transaction_id", "change_type", "row.*")


def write_changes(changes: DataFrame, root: str, month: str) -> None:
    """Put one run into the change table, in place of an earlier attempt."""
    changes.write.mode("overwrite").parquet(f"{root}/changes/landing_month={month}")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all finished runs."""
    return read_if_stored(spark, f"{root}/changes", CHANGE_SCHEMA).select(*CHANGE_SCHEMA.fieldNames())


def stage_by_month(feed: DataFrame, months: list[str]) -> DataFrame:
    """The rows of ``feed`` with an id that landed in ``months``, stored in a folder for each ``landing_month``."""
    path = f"{new_run_dir(feed.sparkSession, 'landed')}/rows"
    rows = feed.where("transaction_id IS NOT NULL").select(*FEED_COLUMNS, landing_month().alias("landing_month"))
    with unsorted_writes(feed.sparkSession):
        write_parquet(rows.where(F.col("landing_month").isin(months)), path, partition_by="landing_month")
    schema = T.StructType([*[FEED_SCHEMA[c] for c in FEED_COLUMNS], T.StructField("landing_month", T.StringType())])
    return feed.sparkSession.read.schema(schema).parquet(path)


def record_changes(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Run every landing month of ``feed`` that the change table below ``root`` lacks, in ascending order; returns the table.

    Applied in order to an empty table, the changes give the clean rows of the whole feed, ``source_file`` aside.
    Months before the last one recorded are taken to be complete. Rows without an id never reach the fact.
    """
    months = sorted(row[0] for row in feed.select(landing_month()).distinct().collect())
    finished = {row[0] for row in read_changes(spark, root).select("landing_month").distinct().collect()}
    runs = [(run, month) for run, month in enumerate(months) if month not in finished]
    if not runs:
        return read_changes(spark, root)
    latest = latest_copies(spark, root)
    with working_tables(spark):
        landed = stage_by_month(feed, [month for _, month in runs])
        for run, month in runs:
            _record_month(latest, landed.where(F.col("landing_month") == month).select(*FEED_COLUMNS), root, run, month)
    return read_changes(spark, root)


def _record_month(latest: KeyedTable, rows: DataFrame, root: str, run: int, month: str) -> None:
    spark = rows.sparkSession
    with working_tables(spark), enough_partitions(spark, rows.count()):
        changed, before, late = keep_latest(latest, rows, run, repeated_ids(rows))
        replaced = before.join(late, "transaction_id", "left_anti")
        # Transactions without a copy before are new as they are; only the others are compared.
        known = stage_keys(replaced.select("transaction_id"))
        new = cleaning.clean_rows(changed.join(known, "transaction_id", "left_anti")).select("transaction_id", F.lit("INSERT").alias("change_type"), *VALUES)
        both = compare_states(cleaning.clean_rows(replaced), cleaning.clean_rows(changed.join(known, "transaction_id", "left_semi")))
        write_changes(both.unionByName(new), root, month)
