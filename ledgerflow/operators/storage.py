"""Storage statistics read from the stored files themselves.

Rows are counted without reading column data. A table's files and bytes come from a listing, so
that files without rows count too; those of a partition from the hidden ``_metadata`` column.
Spark's file listing already skips hidden, marker and metadata files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import half_up_ratio

MIB = 1_048_576


def _files(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per stored file: its keys, path, size and row count."""
    return df.groupBy(*keys, F.col("_metadata.file_path").alias("_path")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first(F.col("_metadata.file_size")).alias("_bytes")
    )


def table_storage_stats(spark: SparkSession, tables: dict[str, tuple[str, str] | str]) -> DataFrame:
    """Rows, data files and bytes per table, largest first.

    ``tables`` maps a table name to its location, or to a (location, format) pair; the
    default format is Parquet.
    """
    parts = []
    for name, where in tables.items():
        path, fmt = (where, "parquet") if isinstance(where, str) else where
        table, one, none = F.lit(name).alias("table_name"), F.lit(1), F.lit(0)
        rows = spark.read.format(fmt).load(path).agg(F.count(one).alias("rows"))
        parts.append(rows.select(table, "rows", none.alias("files"), none.alias("bytes")))
        # The listing: the files' content is not read unless asked for.
        listed = spark.read.format("binaryFile").load(path).agg(F.count(one).alias("files"), F.sum("length").alias("bytes"))
        parts.append(listed.select(table, none.alias("rows"), "files", "bytes"))
    out = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), F.sum("files").alias("file_count"), F.sum("bytes").alias("total_bytes"))
    return out.select(
        "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("file_count").cast("long"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        half_up_ratio(F.coalesce(F.col("total_bytes"), F.lit(0)), F.lit(MIB), 2).cast("decimal(18,2)").alias("size_mib"),
    ).orderBy(F.col("total_bytes").desc(), "table_name")


def partition_stats(spark: SparkSession, path: str, partition_by=("year", "month", "day")) -> DataFrame:
    """Rows, files and bytes of each stored partition, in partition order."""
    keys = list(partition_by)
    df = spark.read.parquet(path)
    files = _files(df.select(*keys, "_metadata"), keys)
    return (
        files.groupBy(*keys)
        .agg(
            F.sum("_rows").cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("file_count"),
            F.sum("_bytes").cast("long").alias("total_bytes"),
        )
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )
