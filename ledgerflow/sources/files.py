"""File sources and sinks: landing feeds in CSV, JSON or Parquet, and partitioned table writes.

Readers always pass the declared schema, so no inference pass runs over the data and a
value that does not fit its type becomes NULL instead of changing the column's type.
Writers default to overwriting only the partitions present in the data they write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import FEED_SCHEMA
from ledgerflow.session import small_reads

FORMATS = ("csv", "json", "parquet")

# Landing files of transactions; other exports in the same folder are ignored.
LANDING_GLOB = "transactions_*"


def check_format(fmt: str) -> str:
    """Reject an unknown file format before any data is touched."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def _file_schema(schema: T.StructType, drop: str | None) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != drop])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, glob: str | None = None,
             enforce_header: bool = True) -> DataFrame:
    """CSV with a header row, PERMISSIVE mode: malformed lines become rows with NULLs.

    With ``enforce_header`` the header must name the schema's columns, so a file whose
    columns are in another order or under other names fails instead of binding by position.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if enforce_header and schema is not None:
        reader = reader.option("enforceSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False,
              glob: str | None = None) -> DataFrame:
    """JSON Lines, or with ``multiline`` whole files holding one array of objects."""
    reader = spark.read.option("mode", "PERMISSIVE").option("multiLine", multiline)
    # NaN and infinite amounts are written as bare tokens by some exporters.
    reader = reader.option("allowNonNumericNumbers", True)
    if schema is not None:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet, discovering partition columns from the folder layout."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landing(spark: SparkSession, path: str, fmt: str = "csv", multiline: bool | None = None,
                 glob: str | None = LANDING_GLOB) -> DataFrame:
    """Raw transactions from landing files, with the declared all-nullable feed schema.

    For CSV and JSON the ``source_file`` column is taken from each file's name. Parquet
    landing data carries its own ``source_file`` column.
    """
    check_format(fmt)
    if fmt == "parquet":
        return read_parquet(spark, path, FEED_SCHEMA)
    file_schema = _file_schema(FEED_SCHEMA, "source_file")
    if fmt == "csv":
        df = read_csv(spark, path, file_schema, glob=f"{glob}.csv" if glob else None)
    else:
        df = read_json(spark, path, file_schema, multiline=True if multiline is None else multiline,
                       glob=f"{glob}.json" if glob else None)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def rebalanced(df: DataFrame, keys) -> DataFrame:
    """``df`` dealt by the columns a write partitions by: few files for each partition, several even ones for a large one."""
    return df.hint("rebalance", *keys)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "overwrite",
                compression: str | None = None, dynamic: bool = True, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as a table of files, optionally partitioned.

    With ``dynamic`` an overwrite replaces only the partitions present in ``df``; every
    other partition of the target stays as it was.
    """
    check_format(fmt)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        # Keep text exactly as it is: the CSV writer trims spaces unless told not to, and a
        # doubled quote, unlike a backslash, never changes the text around it.
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        # Each task sorts its rows by partition before it writes them.
        with small_reads(df.sparkSession):
            writer.save(path)
    else:
        writer.save(path)


def write_parquet(df: DataFrame, path: str, partition_by=None, codec: str = "zstd", **kw) -> None:
    write_table(df, path, "parquet", partition_by, compression=codec, **kw)


def write_csv(df: DataFrame, path: str, partition_by=None, codec: str = "gzip", **kw) -> None:
    write_table(df, path, "csv", partition_by, compression=codec, **kw)


def write_json(df: DataFrame, path: str, partition_by=None, codec: str = "gzip", **kw) -> None:
    write_table(df, path, "json", partition_by, compression=codec, **kw)


def overwrite_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet", **kw) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for."""
    write_table(df, path, fmt, partition_by, mode="overwrite", dynamic=True, **kw)
