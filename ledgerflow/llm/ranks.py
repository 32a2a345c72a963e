"""Positions of rows within their group, for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.enrichment import stage_in_ranges


def rank_rows(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``rank``, each row's place in its ``group`` by ``order``, from 0, and ``size``, the group's rows.

    ``group`` holds no NULLs; in ``order`` they come first. Rows are stored in ranges of this order and
    numbered within them. What a group has in earlier ranges is added, which concerns one group for each range at most.
    """
    ranged = stage_in_ranges(df, [F.col(name).asc_nulls_first() for name in (group, *order)])
    parts = ranged.groupBy(group, "_piece").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.withColumn("_before", F.sum("_rows").over(earlier)).where("_before > 0").select(group, "_piece", "_before")
    within = Window.partitionBy(group, "_piece").orderBy(*[F.col(name).asc_nulls_first() for name in order])
    placed = ranged.withColumn("_place", F.row_number().over(within)).join(F.broadcast(begun), [group, "_piece"], "left")
    sizes = parts.groupBy(group).agg(F.sum("_rows").alias("size"))
    ranked = placed.withColumn("rank", F.col("_place") - 1 + F.coalesce("_before", F.lit(0)))
    return ranked.join(sizes, group).select(*df.columns, "rank", "size")
