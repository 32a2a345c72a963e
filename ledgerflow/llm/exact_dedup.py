"""Exact duplicates of a new batch, within itself and against an immutable snapshot of earlier texts.

The snapshot keeps one row for each distinct text and a static binary-fuse filter for each shard of
their digests. Only digests that pass the filter are joined with the snapshot's rows, and the texts
of such pairs are compared byte for byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import fuse_filter
from ledgerflow.llm.text import SPACE, split_by_ids, stage

#: Distinct digests to a filter, at most about.
SHARD_ROWS = 1 << 16


class Snapshot(NamedTuple):
    """Stored tables of one snapshot: its distinct texts and the filters over their keys."""

    groups: DataFrame
    filters: DataFrame
    shards: int


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def digest_rows(docs: DataFrame) -> DataFrame:
    """Stored ``(doc_id, row_no, text_sha256)``; ``row_no`` tells rows apart that repeat a ``doc_id``."""
    return stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.monotonically_increasing_id().alias("row_no"),
            F.sha2(normalised(F.col("text").cast("string")), 256).alias("text_sha256"),
        ),
        "digests",
    )


def group_digests(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest: its first row by ``doc_id`` (NULL last) and its number of rows."""
    return digests.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")).alias("first"),
        F.count("*").alias("size"),
    ).withColumn("key", F.xxhash64("text_sha256"))


def build_snapshot(digests: DataFrame, tested: int = 0) -> Snapshot:
    """Store the distinct texts behind ``digests`` and a filter for each shard of them.

    A shard has about ``SHARD_ROWS`` of these texts or of the ``tested`` ones to come, whichever are more.
    """
    groups = stage(group_digests(digests), "snapshot")
    shards = max(groups.count(), tested) // SHARD_ROWS + 1

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        table = fuse_filter.build(shard["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "table": [table]})

    keyed = groups.select(F.pmod("key", F.lit(shards)).alias("shard"), "key")
    return Snapshot(groups, stage(keyed.groupBy("shard").applyInPandas(build, "shard long, table binary"), "filters"), shards)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The keys of ``groups`` that pass the snapshot's filters."""

    def test(keys: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or tables.empty:
            return keys[["key"]].iloc[:0]
        return keys.loc[fuse_filter.contains(tables["table"].iloc[0], keys["key"].to_numpy(np.int64).view(np.uint64)), ["key"]]

    keyed = groups.select(F.pmod("key", F.lit(snapshot.shards)).alias("shard"), "key")
    return keyed.groupBy("shard").cogroup(snapshot.filters.groupBy("shard")).applyInPandas(test, "key long")


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The digests of ``pairs`` (``text_sha256``, ``known_id``, ``new_id``) whose two texts are equal byte for byte."""
    sides = stage(pairs.select(F.explode(F.array("known_id", "new_id")).alias("side_id"), "text_sha256"), "pairs")
    texts = split_by_ids(docs, sides)[0].select(F.col("doc_id").cast("long").alias("side_id"), F.col("text").cast("string").alias("text"))
    held = sides.join(texts, sides["side_id"].eqNullSafe(texts["side_id"])).select("text_sha256", normalised("text").alias("text"))
    held = held.where(F.sha2("text", 256) == F.col("text_sha256"))
    return held.groupBy("text_sha256").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low = high").select("text_sha256")


def exact_duplicates(known: DataFrame, batch: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``known`` and ``batch``.

    Texts are equal if they are identical once each run of white space is one space; NULL and empty
    texts are equal. Of equal texts the row with the smallest ``doc_id`` stays, one row only where a
    ``doc_id`` repeats; rows without one come last. Columns other than ``doc_id`` and ``text`` are
    ignored, and either table may be empty.
    """
    old_rows, new_rows = digest_rows(known), digest_rows(batch)
    groups = stage(group_digests(new_rows), "batch")
    snapshot = build_snapshot(old_rows, groups.count())
    positive = groups.join(screen(groups, snapshot), "key", "left_semi")
    old = snapshot.groups.select("text_sha256", F.col("first").alias("old_first"), F.col("size").alias("old_size"))
    matched = stage(positive.drop("key").join(old, "text_sha256"), "matched")
    pairs = matched.select("text_sha256", F.col("old_first.doc_id").alias("known_id"), F.col("first.doc_id").alias("new_id"))
    equal = matched.join(same_bytes(pairs, known.select("doc_id", "text").union(batch.select("doc_id", "text"))), "text_sha256")
    #: In a tie on the id, the snapshot's row stays.
    older = F.struct("old_first.no_id", "old_first.doc_id") <= F.struct("first.no_id", "first.doc_id")
    merged = stage(
        equal.select(
            "text_sha256", older.alias("old_stays"), F.when(older, F.col("old_first")).otherwise(F.col("first")).alias("stays"),
            (F.col("size") + F.col("old_size")).alias("all_rows"),
        ),
        "merged",
    )

    def named(rows: DataFrame, own: DataFrame, is_old: bool) -> DataFrame:
        own = own.select("text_sha256", "first", "size").join(merged, "text_sha256", "left").select(
            "text_sha256",
            F.coalesce("stays", "first").alias("stays"),
            F.coalesce("all_rows", "size").alias("group_size"),
            F.coalesce(F.col("old_stays") == F.lit(is_old), F.lit(True)).alias("here"),
        )
        return rows.join(own, "text_sha256").select(
            "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
            (F.col("here") & (F.col("row_no") == F.col("stays.row_no"))).alias("kept"), "text_sha256",
        )

    return named(old_rows, snapshot.groups, True).union(named(new_rows, groups, False))
