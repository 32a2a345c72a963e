"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases whose ends depend on the few symbols around them alone: coin
tossing turns neighbouring symbols into small labels that differ, and phrases end at the labels' local
minima. A phrase is named by a hash of its symbols, and the names are the symbols of the next level.
So equal substrings get equal names inside, wherever they lie. The fingerprint keeps the smallest
hash in each of its slots over the names of the upper levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from ledgerflow.llm.text import limit_arrow_rows, utf8

#: Levels of phrases, and the first whose names are kept.
LEVELS, KEPT_FROM = 3, 2
#: Slots of a fingerprint, a byte each; 0 marks an empty one.
SLOTS = 128
#: Bytes parsed at once.
CHUNK = 1 << 18
#: Odd factors by place in a phrase.
FACTORS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def toss(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which a symbol differs from the one before: its place and its value.

    The first symbol of a document is set against its complement, so its label is its own lowest bit.
    """
    differ = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=differ[1:])
    differ[starts] = 1
    below = ~differ & (differ - differ.dtype.type(1))
    place = np.bitwise_count(below)
    return place << 1 | ((symbols & (below + below.dtype.type(1))) != 0)


def mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return names ^ (names >> np.uint64(32))


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, and where each document's begin. ``starts`` are the documents' first symbols.

    A run of one symbol first becomes a single symbol, so that neighbours always differ.
    """
    change = np.empty(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=change[1:])
    change[starts] = True
    kept = np.flatnonzero(change)
    if len(kept) < len(symbols):
        runs = np.diff(kept, append=len(symbols)).astype(np.uint64)
        starts = np.searchsorted(kept, starts)
        symbols = symbols[kept].astype(np.uint64) ^ (runs - np.uint64(1)) << np.uint64(40)
    labels = toss(symbols.astype(np.uint32), starts)
    for _ in range(2):
        labels = toss(labels, starts)
    first = np.zeros(len(symbols), bool)
    np.logical_and(labels[1:-1] < labels[:-2], labels[1:-1] <= labels[2:], out=first[1:-1])
    first[starts[1:] - 1] = False
    first[starts] = True
    heads = np.flatnonzero(first)
    sizes = np.diff(heads, append=len(symbols))
    place = np.arange(len(symbols), dtype=np.int32) - np.repeat(heads.astype(np.int32), sizes)
    return mix(np.add.reduceat(symbols * FACTORS[place & 63], heads)), np.searchsorted(heads, starts)


def fingerprint_texts(texts: list[bytes]) -> np.ndarray:
    """Fingerprints of texts as rows of ``SLOTS`` bytes; an empty text has an empty one."""
    least = np.full((len(texts), SLOTS), -1, np.int64).view(np.uint64)
    full = np.flatnonzero([len(text) for text in texts])
    if len(full):
        symbols = np.frombuffer(b"".join([texts[i] for i in full]), np.uint8)
        starts = np.cumsum([0] + [len(texts[i]) for i in full[:-1]])
        for level in range(1, LEVELS + 1):
            symbols, starts = phrases(symbols, starts)
            if level >= KEPT_FROM:
                owners = np.repeat(full, np.diff(starts, append=len(symbols)))
                np.minimum.at(least.reshape(-1), owners * SLOTS + (symbols & np.uint64(SLOTS - 1)).astype(np.int64), mix(symbols))
    return np.where(least == np.uint64(2**64 - 1), 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def add_fingerprints(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as binary column ``name``, in place of any of that name.

    Equal texts have equal fingerprints. NULL counts as empty, and an empty text's fingerprint is all
    zero. Rows and other columns stay as they are; an empty table stays empty.
    """
    limit_arrow_rows(rows.sparkSession)
    rows = rows.drop(name)
    at = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, chunk, size = [], [], 0
            for value in utf8(batch.column(at)):
                chunk.append(value)
                size += len(value)
                if size > CHUNK:
                    prints.append(fingerprint_texts(chunk))
                    chunk, size = [], 0
            prints.append(fingerprint_texts(chunk))
            column = pa.array([row.tobytes() for part in prints for row in part], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, BinaryType())]))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of phrases that two texts have in common, estimated from their fingerprints: from 0 to 1.

    Two empty texts are alike. The slots' share of equal bytes estimates the phrases in both over those
    in either; it is restated as twice the phrases in both over the two texts' phrases.
    """
    one, two = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, SLOTS) for side in (a, b))
    held = ((one | two) > 0).sum(axis=1)
    equal = ((one == two) & (one > 0)).sum(axis=1)
    share = np.where(held > 0, equal / np.maximum(held, 1), 1.0)
    return pd.Series(2 * share / (1 + share))
