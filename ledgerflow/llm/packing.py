"""Pack token sequences of fixed capacity by bin completion over the histogram of piece lengths.

Pieces of one length are interchangeable, so the search works on at most ``capacity`` counts however
many documents there are. Around the largest piece left it enumerates fillings depth first, with the
best fit as incumbent, and prunes those that cannot waste less. A filling is used as often as the
counts allow. If more sequences result than the pieces need at least, the last ones are opened again, more and
more of them, and completed by branching over every undominated filling. Spark then ranks the pieces of each length and looks up their places.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerflow.llm.text import limit_arrow_rows, stage, utf8

#: Words whose ids a worker remembers.
MEMORY = 1_500_000
#: Fillings tried for one sequence before the best so far is taken.
TRIES = 5_000
#: Sequences that are opened again at most, and fillings tried for them, where the first solution is not known to be the best.
REOPENED, BRANCHES = 256, 100_000
#: Pieces of one length that are ranked together.
RANK_ROWS = 10_000
#: Marks that the tokenizer splits off a word's end together, and lower-case words of common Latin letters.
MARKS = b".,;:!?&%$#*|"
LATIN = re.compile(r"[a-z\xdf-\xf6\xf8-\xff]+")


class WordIds(dict):
    """Token ids by word, as unsigned 32-bit numbers, found on first use and then remembered.

    The tokenizer drops white space and never joins words over it, so a text's ids are its words' ids.
    Plain words go straight to the tokenizer's BPE model, which is several times faster.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def __missing__(self, word: bytes) -> bytes:
        parts = self.parts
        letters = word.lower().rstrip(MARKS)
        marks = word[len(letters) :]
        #: Marks only split off a letter or digit; after other signs they belong to one token.
        if marks and letters and not letters[-1:].isalnum() and not LATIN.fullmatch(letters.decode(errors="replace")):
            letters, marks = word, b""
        if (ids := parts.get(letters)) is None:
            ids = parts[letters] = self.look_up(letters)
        if marks:
            if (more := parts.get(marks)) is None:
                more = parts[marks] = self.look_up(marks)
            ids += more
        self[word] = ids
        return ids

    def look_up(self, part: bytes) -> bytes:
        text = part.decode(errors="replace")
        if part.isalpha():
            ids = [token.id for token in self.model.tokenize(text)]
        elif LATIN.fullmatch(text := text.lower()):
            ids = [token.id for token in self.model.tokenize(text.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        if len(self) + len(self.parts) > MEMORY:
            self.clear()
            self.parts = {b"": b""}
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One memory for all tasks of a worker."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and the end id, cut only where longer than ``capacity``."""
    limit_arrow_rows(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out)) or [[]] * len(names)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def best_filling(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Lengths that leave the least of ``room`` empty. ``lengths`` is ascending; ``counts`` says how many there are.

    Fillings are built in descending order, so none is tried twice. The first is the best fit, which
    stays the incumbent until another wastes less; a branch ends where all smaller pieces together
    cannot bring its waste below the incumbent's. A swap for a larger piece that still fits is tried
    first, so dominated fillings never win.
    """
    below = list(accumulate(size * counts[size] for size in lengths))
    used: Counter[int] = Counter()
    best: list[int] = []
    least, tries = room, 0

    def search(chosen: list[int], top: int, room: int) -> None:
        nonlocal best, least, tries
        if room < least:
            best, least = chosen[:], room
        at = min(bisect_right(lengths, room) - 1, top)
        while at >= 0 and least and tries < TRIES and room - below[at] < least:
            size = lengths[at]
            tries += 1
            if counts[size] > used[size]:
                used[size] += 1
                search([*chosen, size], at, room - size)
                used[size] -= 1
            at -= 1

    search([], len(lengths) - 1, room)
    return best


def fillings(counts: Counter[int], top: int, room: int, slack: int, budget: Iterator[int]) -> Iterator[list[int]]:
    """Every undominated filling of ``room`` with pieces up to ``top`` that leaves at most ``slack`` empty.

    A filling that still has room for a piece left over is dominated by the one with that piece. Every piece tried
    takes one from ``budget``; nothing more is found once that ends.
    """
    sizes = sorted((size for size, n in counts.items() if n and size <= min(top, room)), reverse=True)
    if room <= slack and not any(n and size <= room for size, n in counts.items()):
        yield []
    held = sum(size * counts[size] for size in sizes)
    for size in sizes:
        if room - held > slack or next(budget, None) is None:
            return
        held -= size * counts[size]
        counts[size] -= 1
        for rest in fillings(counts, size, room - size, slack, budget):
            yield [size, *rest]
        counts[size] += 1


def fill_exactly(pieces: Counter[int], capacity: int, bins: int, budget: Iterator[int]) -> list[list[int]] | None:
    """All ``pieces`` in at most ``bins`` fillings, or None if there is no such way or ``budget`` ends first."""
    dead: set[frozenset] = set()

    def complete(left: Counter[int], slack: int) -> list[list[int]] | None:
        if not left:
            return []
        state = frozenset(left.items())
        if state in dead:
            return None
        largest = max(left)
        others = left - Counter([largest])
        for filling in fillings(Counter(others), largest, capacity - largest, slack, budget):
            rest = complete(others - Counter(filling), slack - (capacity - largest - sum(filling)))
            if rest is not None:
                return [[largest, *filling], *rest]
        dead.add(state)
        return None

    slack = bins * capacity - sum(size * n for size, n in pieces.items())
    return complete(pieces, slack) if slack >= 0 else None


def complete_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: fillings that use every piece of the histogram, each at most ``capacity`` long.

    Their number is the least possible if it equals what all tokens need, or if at most ``REOPENED`` sequences result and
    the search ends within ``BRANCHES``. Otherwise it is the best found.
    """
    found = fill_greedily(histogram, capacity)
    fewest = max(-(-sum(size * n for size, n in histogram.items()) // capacity), sum(n for size, n in histogram.items() if 2 * size > capacity))
    budget, opened = iter(range(BRANCHES)), 2
    while sum(times for times, _ in found) > fewest:
        kept, tail = list(found), []
        while kept and len(tail) < opened:
            times, filling = kept.pop()
            again = min(times, opened - len(tail))
            tail += [filling] * again
            if times > again:
                kept.append((times - again, filling))
        better = fill_exactly(Counter(size for filling in tail for size in filling), capacity, len(tail) - 1, budget)
        if better is not None:
            found = kept + [(1, filling) for filling in better]
        elif not kept or opened >= REOPENED:
            break
        else:
            opened *= 2
    return found


def fill_greedily(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``complete_bins`` without branching: the filling that wastes least, for one largest piece after the other."""
    counts = {size: n for size, n in histogram.items() if n}
    lengths, found = sorted(counts), []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        filling = [largest, *best_filling(lengths, counts, capacity - largest)]
        counts[largest] += 1
        used = Counter(filling)
        times = min(counts[size] // n for size, n in used.items())
        for size, n in used.items():
            counts[size] -= n * times
            if not counts[size]:
                del lengths[bisect_left(lengths, size)]
        found.append((times, filling))
    return found


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length`` from 1 to ``capacity``."""
    total = pieces.count()
    parts = total // RANK_ROWS + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs, sequence, ranks = [], 0, dict.fromkeys(histogram, 0)
    for times, filling in complete_bins(histogram, capacity):
        offset = 0
        for size in filling:
            runs.append((size, ranks[size], sequence, offset))
            ranks[size] += times
            offset += size
        sequence += times
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    #: A length and a rank as one sortable number.
    starts = table[:, 0] << 48 | table[:, 1]

    own = W.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("own", F.row_number().over(own) - 1).join(bases, ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = ranked.select(*columns, (F.col("base") + F.col("own")).alias("rank"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = table[np.searchsorted(starts, length << 48 | rank, side="right") - 1] if len(rank) else np.empty((0, 4), np.int64)
            places = [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``capacity``, one row for each piece.

    A document is its ids, then ``end_id``; only longer ones are cut, into pieces of ``capacity``. A
    NULL or empty text is its end id alone. Rows that repeat a ``doc_id`` are packed each on its own;
    a NULL ``doc_id`` stays NULL. Other columns are ignored; an empty table gives an empty result.
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    return place_pieces(stage(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
