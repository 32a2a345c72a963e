"""Near-duplicates by SimHash: 64-bit fingerprints, linked where few bits differ.

A vantage-point tree over a bounded sample deals the distinct fingerprints to shards by Hamming
distance. A fingerprint outside a node's ball but within ``max_bits`` of it also visits the inside, so
by the triangle inequality every close pair meets in some shard. Each shard searches its pairs exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text import limit_arrow_rows, stage, utf8

#: Fingerprints a shard should hold, sampled ones among them, and the most that the driver samples.
SHARD_ROWS, SHARD_SAMPLE, MAX_SAMPLE = 8192, 32, 1 << 17
#: Fingerprints compared pair by pair at once.
BLOCK = 1024
#: A split that leaves more than this share of the points on one side prunes too little to go on.
PRUNED = 0.9


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a text: bit b is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    cuts = map(slice, starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        octets = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_simhash(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, simhash)`` of every row; the fingerprint is a signed long of the same 64 bits."""
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text, shingle) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def build_tree(sample: np.ndarray, leaf: int, max_bits: int) -> list[tuple[int, int, int, int]]:
    """Vantage-point tree as ``(point, radius, inside, outside)`` nodes; a child below 0 is shard ``-child - 1``."""
    nodes: list[tuple[int, int, int, int]] = []
    shards, rng = 0, np.random.default_rng(1)

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        if len(points) > leaf:
            #: A point of its own for each node: seen from the parent's, all points inside its ball are about as far away.
            point = points[rng.integers(len(points))]
            away = distances(points, point)
            radius = int(np.median(away))
            inside, outside = points[away <= radius + max_bits], points[away > radius]
            if 0 < len(outside) and len(inside) <= PRUNED * len(points):
                at = len(nodes)
                nodes.append((0, 0, 0, 0))
                nodes[at] = (int(point), radius, grow(points[away <= radius]), grow(outside))
                return at
        shards += 1
        return -shards

    grow(sample)
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple[int, int, int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every shard that each point must visit, as ``(index, shard)``."""
    if not nodes:
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    found, todo = [], [(0, np.arange(len(points)))]
    while todo:
        at, index = todo.pop()
        if at < 0:
            found.append((index, np.full(len(index), -at - 1)))
        elif len(index):
            point, radius, inside, outside = nodes[at]
            away = distances(points[index], np.uint64(point))
            todo += [(inside, index[away <= radius + max_bits]), (outside, index[away > radius])]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that links ``a``-``b`` lead to, for each of ``n`` points."""
    low = np.arange(n)
    while len(a):
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            break
        low = new
    return low


def close_groups(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points, the smallest index reachable over links of at most ``max_bits``.

    Splits at vantage points until blocks are small. Points that no ball tells apart are compared in
    blocks, or, for two bits, grouped by the centres they share: two points differ in at most two bits
    exactly if some value lies within one bit of both.
    """
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def keep(index: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        low = roots(len(index), a, b)
        own = np.flatnonzero(low != np.arange(len(index)))
        links.append((index[own], index[low[own]]))

    todo = [np.arange(len(points))]
    while todo:
        index = todo.pop()
        mine = points[index]
        if len(index) > BLOCK:
            away = distances(mine, mine[len(mine) // 2])
            radius = int(np.median(away))
            inside, outside = index[away <= radius + max_bits], index[away > radius]
            if 0 < len(outside) and len(inside) <= PRUNED * len(index):
                todo += [inside, outside]
                continue
            if max_bits == 2:
                near = np.concatenate([mine] + [mine ^ np.uint64(1 << bit) for bit in range(64)])
                order = np.argsort(near, kind="stable")
                same = near[order][1:] == near[order][:-1]
                keep(index, order[1:][same] % len(mine), order[:-1][same] % len(mine))
                continue
        for at in range(0, len(index), BLOCK):
            rows = mine[at : at + BLOCK]
            for to in range(at, len(index), BLOCK):
                a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ mine[None, to : to + BLOCK]) <= max_bits)
                if (a + at != b + to).any():
                    keep(index, a + at, b + to)
    if not links:
        return np.arange(len(points))
    return roots(len(points), np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links]))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    Fingerprints link where at most ``max_bits`` bits differ; ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links, its own included. A text without words, NULL
    included, has fingerprint zero and links like any other. Rows that repeat a ``doc_id`` each keep a
    row; a NULL ``doc_id`` never names a component unless its whole component has none. Columns other
    than the two are ignored. An empty table gives an empty result.

    Equal fingerprints are one point of the search, so copies never form pairs. The tree is fitted on
    at most ``MAX_SAMPLE`` fingerprints; the search is exact whatever the tree. From about 33 million distinct
    fingerprints on, it has some 20,000 shards, and these grow with the table: a task holds about 3 million for 10 billion.
    """
    spark = docs.sparkSession
    prints = stage(add_simhash(docs, shingle), "simhash")
    points = stage(prints.groupBy("simhash").agg(F.min("doc_id").alias("low")).where("low IS NOT NULL"), "simhash")
    wanted = min(MAX_SAMPLE, points.count() // SHARD_ROWS * SHARD_SAMPLE)
    sample = points.select("simhash").orderBy(F.xxhash64("simhash"), "simhash").limit(wanted).toPandas() if wanted else None
    nodes = build_tree(sample["simhash"].to_numpy(np.int64).view(np.uint64), SHARD_SAMPLE, max_bits) if wanted else []

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            index, shard = shards_of(frame["simhash"].to_numpy(np.int64).view(np.uint64), nodes, max_bits)
            yield frame.iloc[index].assign(shard=shard)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        low = close_groups(shard["simhash"].to_numpy(np.int64).view(np.uint64), max_bits)
        own = np.flatnonzero(low != np.arange(len(low)))
        ids = shard["low"].to_numpy()
        return pd.DataFrame({"a": ids[own], "b": ids[low[own]]})

    dealt = points.mapInPandas(deal, "simhash long, low long, shard long")
    links = dealt.groupBy("shard").applyInPandas(link, "a long, b long")
    groups = connected_components(links)
    named = points.join(groups, points["low"] == groups["node"], "left").select(
        "simhash", F.coalesce("component", "low").alias("component_id")
    )
    return prints.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")
