"""Relational warehouse source and sink over JDBC.

Writes overwrite a table's rows but keep its definition (types, keys and indexes) by
truncating instead of dropping it, in batches at read-committed isolation. Reads split a
numeric or date column into ranges so that each executor reads one slice in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 10_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
               batch_rows: int = BATCH_ROWS, max_connections: int | None = None) -> None:
    """Replace the rows of ``table`` with ``df``; the table definition stays as it is."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("isolationLevel", "READ_COMMITTED")
        .option("truncate", True)
        .mode(mode)
    )
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, split_column: str | None = None,
              lower=None, upper=None, partitions: int = 8) -> DataFrame:
    """Read ``table``; with ``split_column`` and its bounds, in ``partitions`` parallel ranges.

    The bounds only shape the ranges: the first and last range are open-ended, so rows
    outside them are still read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if split_column is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
