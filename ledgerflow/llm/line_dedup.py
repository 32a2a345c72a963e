"""Remove passages that repeat an earlier passage: three lines in a row, or any run of 50 words or more.

Lines are compared in overlapping windows of three. Long passages need not fill lines, so runs of
words are compared too. Which runs of a text are looked up is set by the words themselves, so two
texts that share a passage look up the same runs of it, wherever it starts and however its lines break.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.ranks import rank_rows
from ledgerflow.llm.text import WORD, limit_arrow_rows, split_by_ids, stage, utf8

#: Lines to a window.
WINDOW = 3
#: Words to a run, and the neighbouring runs of which one at least is looked up. A shared passage of
#: ``RUN + STEP - 1`` = 50 words thus holds a run that both texts look up, and runs leave no gap in longer ones.
RUN, STEP = 38, 13
#: Odd multipliers of the two hashes of a window or run.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: The hash of a blank line.
BLANK = np.uint64(xxh64_intdigest(b""))
#: Bytes of text whose windows are found together.
TEXT_BYTES = 1 << 20
WORDS = re.compile(WORD.encode())


def hashes(units: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every ``size`` hashed units in a row, from differences of running sums modulo 2**64."""
    if len(units) < size:
        return np.empty(0, np.uint64)
    up = np.cumprod(np.full(len(units), factor, np.uint64))
    down = np.cumprod(np.full(len(units) - size + 1, pow(factor, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units * up)))
    return (sums[size:] - sums[:-size]) * down


def smallest_nearby(values: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each value is the smallest of some ``STEP`` in a row, counting rows whose start is marked ``whole``."""
    n = len(values) - STEP + 1
    if n < 1:
        return np.zeros(len(values), bool)
    low = np.where(whole[:n], reduce(np.minimum, (values[i : i + n] for i in range(STEP))), np.uint64(0))
    low = np.pad(low, STEP - 1)
    return (reduce(np.maximum, (low[i : i + len(values)] for i in range(STEP))) == values) & (values > 0)


def find_windows(texts: list[bytes]) -> list[np.ndarray]:
    """``text, at, size, a, b`` of the texts' line windows that hold a word and of the runs to look up.

    Looked up are the run with the smallest hash of every ``STEP`` neighbours, and the first and last run of the
    text and of each line that holds one, so that copies of whole lines and texts are covered to their ends.
    Lines end at a line feed and are compared without white space at either end.
    """
    lines, words, edges = array("Q"), array("Q"), []
    counts = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts):
        before = len(lines), len(words)
        for line in text.split(b"\n"):
            parts = line.split()
            if len(parts) >= RUN:
                edges += len(words), len(words) + len(parts) - RUN
            lines.append(xxh64_intdigest(line.strip()))
            words.extend(map(xxh64_intdigest, parts))
        counts[:, i] = len(lines) - before[0], len(words) - before[1]
        if counts[1, i] >= RUN:
            edges += before[1], len(words) - RUN
    found = []
    for units, size, count in ((lines, WINDOW, counts[0]), (words, RUN, counts[1])):
        units = np.frombuffer(units, np.uint64) if units else np.empty(0, np.uint64)
        a, b = (hashes(units, size, factor) for factor in FACTORS)
        text = np.repeat(np.arange(len(texts)), count)[: len(a)]
        at = np.arange(len(a)) - (np.cumsum(count) - count)[text]
        left = count[text] - at
        if size == WINDOW:
            full = units != BLANK
            chosen = reduce(np.logical_or, (full[i : i + len(a)] for i in range(WINDOW)))
        else:
            chosen = smallest_nearby(a, left >= RUN + STEP - 1)
            chosen[edges] = True
            chosen &= count[text] >= RUN + STEP - 1
        kept = np.flatnonzero(chosen & (left >= size))
        found.append((text[kept], at[kept].astype(np.int32), np.full(len(kept), size, np.int32), a[kept].view(np.int64), (b[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
    return [np.concatenate(part) for part in zip(*found)]


def passage_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, size, a, b)``: line windows and runs, with their first line or word from 0.

    ``a`` and ``b`` are 96 bits of two independent hashes, so that windows of a large corpus do not collide.
    """
    limit_arrow_rows(docs.sparkSession)
    names = ["doc_id", "at", "size", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows(ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
            text, *columns = find_windows(texts)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(pa.array(text)), *map(pa.array, columns)], names)

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if held > TEXT_BYTES:
                    yield windows(ids, texts)
                    ids, texts, held = [], [], 0
            if texts:
                yield windows(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at int, size int, a long, b int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines, runs)``: where later occurrences of windows and of runs start."""
    windows = stage(passage_windows(docs), "windows")
    first = windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, ["a", "b"]).where(~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + F.col("size")))
    starts = lambda size: F.collect_set(F.when(F.col("size") == size, F.col("at")))
    return later.groupBy("doc_id").agg(starts(WINDOW).alias("lines"), starts(RUN).alias("runs"))


def cut(text: bytes, windows: list[int], runs: list[int]) -> tuple[list[int], bytes]:
    """The lines that go whole, ascending, and the text that is left without the given windows and runs."""
    lines = text.split(b"\n")
    gone_lines = {at + i for at in windows for i in range(WINDOW)}
    counts = [len(line.split()) for line in lines] if runs else [0] * len(lines)
    gone = np.zeros(sum(counts) + 1, bool)
    for at in runs:
        gone[at : min(at + RUN, len(gone) - 1)] = True
    removed, left, first = [], [], 0
    for i, (line, count) in enumerate(zip(lines, counts)):
        here = gone[first : first + count]
        #: A blank line goes with the passage around it.
        whole = here.all() if count else first > 0 and gone[first - 1] and gone[first]
        first += count
        if i in gone_lines or whole:
            removed.append(i)
        elif here.any():
            spans = [word.span() for word in WORDS.finditer(line)]
            turns = np.flatnonzero(np.diff(~here, prepend=False, append=False)).reshape(-1, 2)
            left.append(b" ".join(line[spans[a][0] : spans[b - 1][1]] for a, b in turns.tolist()))
        else:
            left.append(line)
    return removed, b"\n".join(left)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines, removed_lines, text)`` for every row of ``docs`` (``doc_id``, ``text``).

    Of three lines in a row, and of a passage of 50 words or more, the first occurrence, by ``doc_id`` and
    place, stays; every later one goes, and those that overlap merge into one. An occurrence that
    overlaps the first one in the same document stays. Words are compared without the white space between
    them. Up to 12 words may stay at an end of a passage that is not the end of a line or text in both places.

    ``removed_lines`` holds the ascending positions, from 0, of lines that went whole; a line that lost
    a part stays with the rest. Blank lines alone are no passage. A NULL text stays NULL with 0 lines; a
    NULL ``doc_id`` sorts first. Rows that share a ``doc_id`` are documents of their own, in the order of
    their texts. Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        numbered = stage(rank_rows(rows.withColumn("table", F.lit("")), "table", ["doc_id", "text"]).select("doc_id", "rank", "text"), "rows")
        found = drop_repeated_lines(numbered.select(F.col("rank").alias("doc_id"), "text")).withColumnRenamed("doc_id", "rank")
        return numbered.select("doc_id", "rank").join(found, "rank").drop("rank")
    found = stage(repeated_passages(rows).withColumnRenamed("doc_id", "from_id"), "lines")
    touched, rest = split_by_ids(rows, found)
    joined = touched.join(found, touched["doc_id"].eqNullSafe(found["from_id"]), "left").select("doc_id", "text", "lines", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist())
            results = [cut(text, lines or [], runs or []) for text, lines, runs in places]
            removed = pa.array([lines for lines, _ in results], pa.list_(pa.int32()))
            left = pa.array([text for _, text in results], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), removed, left], ["doc_id", "text", "removed", "rest"])

    changed = joined.mapInArrow(run, "doc_id long, text string, removed array<int>, rest binary")
    changed = changed.select("doc_id", "text", "removed", F.when(F.col("text").isNotNull(), F.col("rest").cast("string")).alias("rest"))
    every = changed.union(rest.select("doc_id", "text", F.array().cast("array<int>"), F.col("text")))
    return every.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("lines"),
        F.when(F.col("text").isNull(), F.array().cast("array<int>")).otherwise(F.col("removed")).alias("removed_lines"),
        F.col("rest").alias("text"),
    )
