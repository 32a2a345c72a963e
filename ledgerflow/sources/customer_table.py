"""The fact stored by customer, so that a lookup opens only the files that hold the customer's rows.

Rows are cut into even ranges of customer, day and id, one folder each, and an index keeps every range's first
and last customer. A customer with very many rows fills ranges of their own; all others share theirs
with few.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.files import write_parquet

#: Rows of a file, at most: half a per cent of the table, but neither fewer nor more than these. A task sorts a file's rows in memory.
FEWEST, MOST = 5_000, 700_000


def _most(rows: int) -> int:
    return min(max(FEWEST, rows // 200), MOST)


def customer_ranges(rows: int) -> int:
    """How many ranges a table of so many rows is cut into."""
    return max(1, math.ceil(rows / (0.7 * _most(rows))))


def write_by_customer(fact: DataFrame, path: str) -> None:
    """Store ``fact`` below ``path`` with all its rows and columns.

    Rows that come in ranges of customers already, with a ``range`` number each, are written as they come.
    """
    rows = fact.count()
    if "range" not in fact.columns:
        order = ["customer_id", "transaction_date", "transaction_id"]
        fact = fact.repartitionByRange(customer_ranges(rows), *order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    write_parquet(fact, f"{path}/rows", partition_by="range", mode="errorifexists", dynamic=False, max_records_per_file=_most(rows))
    stored = fact.sparkSession.read.parquet(f"{path}/rows")
    stored.groupBy("range").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).coalesce(1).write.parquet(f"{path}/index")


def customer_rows(spark: SparkSession, path: str, customer_id: str) -> DataFrame:
    """One customer's rows of the table that :func:`write_by_customer` stored; only the ranges with this customer are read."""
    ranges = spark.read.parquet(f"{path}/index").where((F.col("first") <= customer_id) & (F.col("last") >= customer_id))
    held = [row[0] for row in ranges.select("range").collect()]
    return spark.read.parquet(f"{path}/rows").where(F.col("range").isin(held) & (F.col("customer_id") == customer_id)).drop("range")


def lookup_costs(spark: SparkSession, path: str) -> DataFrame:
    """For each customer of the stored table: their rows, and how many files and rows a lookup has to read."""
    rows = spark.read.parquet(f"{path}/rows").select("customer_id", "amount", "transaction_date", F.col("_metadata.file_path").alias("file"))
    parts = rows.groupBy("customer_id", "file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"), F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("all_rows"))
    return parts.join(files, "file").groupBy("customer_id").agg(
        F.sum("rows").alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.count(F.lit(1)).alias("file_count"), F.sum("all_rows").alias("rows_in_files"),
    )
