"""Backups of stored tables, each with a manifest that a restore is checked against.

A backup is a folder of its own: the tables, a manifest with the size and SHA-256 of every file, and a
marker, written last, that describes the tables, their rows and the manifest. So a backup without a marker is
unfinished. A restore first reads every file of the backup once, and writes nothing unless all of them are as listed.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import job_id
from ledgerflow.session import unsorted_writes
from ledgerflow.sources.files import write_parquet

_PARTITION = re.compile(r"([^/=]+)=[^/]*(?=/)")


class DamagedBackup(Exception):
    """A backup that is unfinished, or whose files are not those of its manifest."""


def partition_columns(table: DataFrame) -> list[str]:
    """The columns that a stored table's folders are named after."""
    file = table.select("_metadata.file_path").first()
    return [name for name in _PARTITION.findall(file[0]) if name in table.columns] if file else []


def row_marks(table: DataFrame) -> list[Column]:
    """Aggregates that are equal for tables of equal rows, repeated ones counted, in any order.

    They add up two 64-bit hashes of each row. The hashes skip NULLs, so where these are is hashed, too.
    """
    present = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in table.columns])
    hashes = [F.xxhash64(F.lit(seed), present, *table.columns).cast("decimal(38,0)") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(h), F.lit(0)).cast("string").alias(f"mark_{i}") for i, h in enumerate(hashes)]]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and SHA-256 of every table file in a backup as it is now."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    name = F.substring_index("path", f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/tables/", -1)
    return reader.load(f"{folder}/tables").select(name.alias("file"), F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256"))


def _copy(table: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a stored table again. Its rows come in files of their partition, so few files result without a shuffle or a sort."""
    with unsorted_writes(table.sparkSession):
        write_parquet(table, path, partition_by=partition_by or None, mode="errorifexists", dynamic=False)


def back_up(tables: dict[str, DataFrame], root: str, run_at) -> str:
    """Copy stored ``tables`` into a new backup below ``root``, named after ``run_at``, and return its folder.

    A folder that is already there is never touched, finished or not: the backup fails instead.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = f"{root.rstrip('/')}/{spark.range(1).select(job_id(run_at)).first()[0].replace('ETL', 'backup')}"
    described = {}
    for name, table in tables.items():
        partition_by = partition_columns(table)
        copied = Observation(name)
        _copy(table.observe(copied, *row_marks(table)), f"{folder}/tables/{name}", partition_by)
        described[name] = {"schema": table.schema.jsonValue(), "partition_by": partition_by, **copied.get}
    _files(spark, folder).write.mode("errorifexists").parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    marker = {"tables": described, "manifest": manifest.agg(*row_marks(manifest)).first().asDict()}
    spark.createDataFrame([(json.dumps(marker),)], "marker string").coalesce(1).write.mode("errorifexists").text(f"{folder}/complete")
    return folder


def _read_marker(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/complete").first()[0])


def marks_of_backup(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The :func:`row_marks` of each table, taken from the stored rows while they were backed up."""
    return {name: {k: v for k, v in table.items() if k not in ("schema", "partition_by")} for name, table in _read_marker(spark, folder)["tables"].items()}


def check_backup(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The backup's tables with their schema, partitioning and rows; fails unless every file is as its manifest says."""
    try:
        marker = _read_marker(spark, folder)
        manifest = spark.read.parquet(f"{folder}/manifest")
    except (AnalysisException, TypeError, ValueError) as err:
        raise DamagedBackup(f"{folder} is not a finished backup") from err
    if manifest.agg(*row_marks(manifest)).first().asDict() != marker["manifest"]:
        raise DamagedBackup(f"the manifest of {folder} was altered")
    listed, found = manifest.withColumn("listed", F.lit(1)), _files(spark, folder).withColumn("found", F.lit(1))
    wrong = listed.join(found, ["file", "bytes", "sha256"], "full").where("listed IS NULL OR found IS NULL").select("file").distinct()
    names = [row[0] for row in wrong.orderBy("file").limit(10).collect()]
    if names:
        raise DamagedBackup(f"{folder} has missing, altered or unknown files, the first of them: {', '.join(names)}")
    return marker["tables"]


def restore(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame]:
    """Check the backup in ``folder``, then write its tables below ``target``, where none of them may exist, and return them."""
    restored = {}
    for name, table in check_backup(spark, folder).items():
        schema = T.StructType.fromJson(table["schema"])
        _copy(spark.read.schema(schema).parquet(f"{folder}/tables/{name}"), f"{target}/{name}", table["partition_by"])
        restored[name] = spark.read.schema(schema).parquet(f"{target}/{name}")
    return restored


def compare_tables(stored: dict[str, DataFrame], restored: dict[str, DataFrame], marks: dict[str, dict] | None = None) -> DataFrame:
    """One row for each stored table: its rows, the restored ones, and whether rows, columns, types and partitioning are the same.

    With the ``marks`` of the backup (see :func:`marks_of_backup`), the stored rows are not read again.
    """
    found = []
    for name, table in stored.items():
        other = restored[name]
        mine = marks[name] if marks else table.agg(*row_marks(table)).first().asDict()
        its = other.agg(*row_marks(other)).first().asDict()
        types = lambda t: [(f.name, f.dataType.simpleString()) for f in t.schema]
        same = mine == its and types(table) == types(other) and partition_columns(table) == partition_columns(other)
        found.append((name, mine["rows"], its["rows"], same))
    spark = next(iter(stored.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, stored_rows long, restored_rows long, identical boolean")
