"""Helpers shared by the corpus operators: word rules, learning folds and staged tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir

#: White space of the corpus operators: space and the five ASCII controls from tab to carriage return.
#: ``bytes.split()`` splits at exactly these.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows sent to Python at once, so that a run of very long texts still fits a worker's memory.
ARROW_ROWS = 1000

#: Slots that ids are hashed to where a broadcast tells rows apart; this bounds the broadcast for any corpus.
ID_SLOTS = 1 << 20


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; a NULL id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    It cuts lineage and keeps costly columns from being computed again; the files outlive any executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame) -> DataFrame:
    """Store ``docs`` as ``(doc_id, row)``: a number that no other row has, and the row itself.

    Rows without an id, or with one that others have too, can then be told apart.
    """
    return stage(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "rows")


def limit_arrow_rows(spark: SparkSession) -> None:
    """Bound the rows of the batches that later plans of this session send to Python."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ARROW_ROWS:
        spark.conf.set(key, str(ARROW_ROWS))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as bytes, one at a time; NULL counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` may be in the one column of stored ``ids``, and all other rows.

    Only the first part then needs a join that moves texts. The two are told apart by a broadcast of
    at most ``ID_SLOTS`` numbers; with very many ids the first part grows, but nothing is lost. NULL is an id like any other.
    """
    slot = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(ID_SLOTS))
    slots = F.broadcast(ids.select(slot(ids[ids.columns[0]]).alias("slot")).distinct())
    match = slot(docs["doc_id"]) == slots["slot"]
    return docs.join(slots, match, "left_semi"), docs.join(slots, match, "left_anti")
