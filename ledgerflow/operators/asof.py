"""As-of join: each row gets the version of its key that was valid at the row's time.

Rows and versions are merged into one order of key and time and cut into even ranges, so a key with
any number of rows or versions is spread over tasks. Within a range, a row's version is the latest one
above it, found as the sorted range is stored. A range that starts in the middle of a key also gets the last version of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.enrichment import stage_in_ranges


def _latest_above(key: Column, change: Column, kind: T.StructType) -> Column:
    """For sorted rows: the last ``change`` up to each row that has the row's ``key``."""

    @F.arrow_udf(kind)
    def latest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last_key, last = None, None
        for keys, changes in batches:
            own = len(keys)
            if last is not None:
                keys, changes = pa.concat_arrays([last_key, keys]), pa.concat_arrays([last, changes])
            numbers = keys.to_numpy(zero_copy_only=False)
            places = np.where(changes.is_valid().to_numpy(zero_copy_only=False), np.arange(len(keys)), -1)
            places = np.maximum.accumulate(places)
            missing = (places < 0) | (numbers[places] != numbers)
            found = changes.take(pa.array(places, mask=missing))
            if len(keys):
                last_key, last = keys[-1:], found[-1:]
            yield found[len(keys) - own:]

    # Spark drops the sort below a deterministic function where a later step sorts again.
    return latest.asNondeterministic()(key, change)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str = "valid_from",
               into: str = "version", pieces: int | None = None) -> DataFrame:
    """``rows`` with a struct column ``into``: the version of ``key`` with the latest ``valid_from`` up to ``at``.

    A version counts from its ``valid_from`` on, that moment included. Rows without a time get the latest version;
    rows before the first version, without a key or with an unknown one get NULL. A version without ``valid_from``
    counts from the beginning of time, one without a key never. If versions of a key share a
    ``valid_from``, the greatest by their other columns counts. Both sides have columns of the same types
    for ``key`` and time. No row is lost or repeated.
    """
    version = F.struct(F.col(valid_from).alias("_from"), F.struct(*versions.columns).alias("_version"))
    changes = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(valid_from).isNull().cast("int").alias("_undated"), F.col(valid_from).alias("_at"), version.alias("_change"),
    )
    #: First the undated versions, then everything in order of time, then the rows without a time.
    changes = changes.select("_key", (-F.col("_undated")).alias("_phase"), "_at", F.lit(0).alias("_kind"), "_change", F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(
        F.col(key).alias("_key"), F.col(at).isNull().cast("int").alias("_phase"), F.col(at).alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(changes.schema["_change"].dataType).alias("_change"), F.struct(*rows.columns).alias("_row"),
    )
    order = [F.col(name).asc_nulls_first() for name in ("_key", "_phase", "_at", "_kind", "_change")]
    found = _latest_above(F.xxhash64("_key"), F.col("_change"), changes.schema["_change"].dataType)
    merged = stage_in_ranges(changes.unionByName(asked), order, pieces, _found=found)
    local = merged.where("_kind = 1")

    # A border between two ranges cuts at most one key, so both broadcasts hold fewer rows than twice the ranges.
    cut = merged.groupBy("_key").agg(F.min("_piece").alias("_first"), F.max("_piece").alias("_last")).where("_first < _last AND _key IS NOT NULL")
    parts = merged.join(F.broadcast(cut.select("_key")), "_key", "left_semi").groupBy("_key", "_piece").agg(F.max("_change").alias("_latest"))
    before = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_key", "_piece", F.last("_latest", ignorenulls=True).over(before).alias("_carried"))
    joined = local.join(F.broadcast(carried), ["_key", "_piece"], "left")
    return joined.select("_row.*", F.coalesce("_found", "_carried")["_version"].alias(into))
