"""Score texts with a log-bilinear language model trained by noise-contrastive estimation in numpy.

The model predicts a token from the one before: their vectors' product plus the token's bias, normalised
over the whole vocabulary. Frequent tokens are symbols of their own. Others share a symbol by their last
bytes, and a smoothed count says how likely each is within it. Every task trains on all of its learning
texts from the same start, and the vectors are averaged by how often each symbol was seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import limit_arrow_rows, stage, utf8

#: Symbols of single tokens and of classes, the length of their vectors, and tokens whose counts every task holds.
FREQUENT, CLASSES, DIMENSIONS, HELD = 4096, 1024, 16, 1 << 18
SYMBOLS = FREQUENT + CLASSES
#: Tokens to a training step, noise samples to a step, steps' rate, and texts' tokens handled at once.
STEP, NOISE, RATE, CHUNK = 1 << 14, 256, 0.1, 1 << 18
#: Tokens that every symbol is taken to have beyond those counted.
UNSEEN = 0.05
#: Ends every text. No word holds white space.
END = b"\n"
#: Words that a task remembers.
MEMORY = 1_000_000


class Counts(NamedTuple):
    """Token counts of the learning texts: a stored table of all, and what every task needs of it."""

    table: DataFrame
    tokens: int
    distinct: int
    held: dict[bytes, int]
    #: Tokens, and distinct ones, behind each symbol.
    symbol_tokens: np.ndarray
    symbol_distinct: np.ndarray


class Model(NamedTuple):
    """Vectors of the symbols as context and as prediction, biases, and the logarithm of each context's normaliser."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    normaliser: np.ndarray


def tokens_of(text: bytes) -> list[bytes]:
    """Words with A to Z in lower case, then one end."""
    return [*text.lower().split(), END]


def class_of(word: bytes) -> int:
    """Symbol of the words that end alike."""
    return FREQUENT + crc32(word[-3:]) % CLASSES


class Symbols(dict):
    """Symbol of every token; those not given at first are classed by their last bytes and remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMORY:
            return class_of(word)
        return self.setdefault(word, class_of(word))


def count_tokens(docs: DataFrame) -> Counts:
    """Count the tokens of all texts. The driver gets up to ``HELD`` of the most frequent and a sum for each symbol."""
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found.update(tokens_of(text))
            if len(found) > MEMORY:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word binary, n long")
    table = stage(words.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    #: The counts' eighths of a power of two say from which count on at most HELD tokens are left.
    sizes = table.groupBy(F.ceil(8 * F.log2("n")).alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()
    fewest, above = None, 0
    for row in sizes:
        above += row["words"]
        if above > HELD:
            break
        fewest = row["size"]
    top = table.where(F.ceil(8 * F.log2("n")) >= fewest).toPandas().sort_values(["n", "word"], ascending=[False, True]) if sizes else None
    held = dict(zip(map(bytes, top["word"]), top["n"].tolist())) if sizes else {}
    own = list(held)[:FREQUENT]
    #: Bytes in single-byte letters, so that the checksum sees the same last bytes as Python does.
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % CLASSES
    rest = table.groupBy(ending.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, distinct = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
    tokens[FREQUENT + rest["class"]], distinct[FREQUENT + rest["class"]] = rest["n"], rest["words"]
    total, words = int(tokens.sum()), int(distinct.sum())
    for symbol, word in enumerate(own):
        tokens[symbol], distinct[symbol] = held[word], 1
        tokens[class_of(word)] -= held[word]
        distinct[class_of(word)] -= 1
    return Counts(table, total, words, held, tokens, distinct)


def symbols_of(held: dict[bytes, int]) -> Symbols:
    return Symbols((word, symbol) for symbol, word in enumerate(list(held)[:FREQUENT]))


def train(pairs: Iterator[tuple[np.ndarray, np.ndarray]], noise: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters after one pass over ``(contexts, tokens)`` in steps, and how often each symbol came up.

    Each step tells its tokens from ``NOISE`` draws of the noise distribution, shared by all contexts.
    The noise costs one product for every distinct context. Steps are scaled by past gradients.
    """
    start = np.random.default_rng(1)
    both = start.normal(0, 0.1, (2 * SYMBOLS, DIMENSIONS + 1)).astype(np.float32)
    #: The last column is the bias beyond the noise distribution's logarithm; contexts have none.
    both[:, -1] = 0
    past = np.full_like(both, 1e-6)
    seen = np.zeros(SYMBOLS, np.int64)
    rng = np.random.default_rng(seed)
    cumulated = np.cumsum(noise)
    for context, token in pairs:
        seen += np.bincount(token, minlength=SYMBOLS)
        drawn = np.minimum(np.searchsorted(cumulated, rng.random(NOISE)), SYMBOLS - 1)
        q, r = both[:SYMBOLS, :-1], both[SYMBOLS:]
        score = np.einsum("ij,ij->i", q[context], r[token, :-1]) + r[token, -1] - np.log(NOISE)
        miss = 1 / (1 + np.exp(np.clip(score, -30, 30)))
        owners, times = np.unique(context, return_counts=True)
        false = 1 / (1 + np.exp(-np.clip(q[owners] @ r[drawn, :-1].T + r[drawn, -1] - np.log(NOISE), -30, 30))) * times[:, None]
        slope = np.zeros_like(both)
        for column in range(DIMENSIONS):
            slope[:SYMBOLS, column] = np.bincount(context, miss * r[token, column], SYMBOLS)
            slope[SYMBOLS:, column] = np.bincount(token, miss * q[context, column], SYMBOLS)
        slope[SYMBOLS:, -1] = np.bincount(token, miss, SYMBOLS)
        slope[owners, :-1] -= false @ r[drawn, :-1]
        np.subtract.at(slope, SYMBOLS + drawn, np.column_stack((false.T @ q[owners], false.sum(axis=0))))
        slope /= len(token)
        past += slope**2
        both += RATE * slope / np.sqrt(past)
    return both[:SYMBOLS, :-1], both[SYMBOLS:], seen


def fit_model(docs: DataFrame, counts: Counts) -> Model:
    """Train on every text of ``docs``; the driver gets the averaged vectors, whose number is fixed."""
    limit_arrow_rows(docs.sparkSession)
    noise = (counts.symbol_tokens + UNSEEN) / (counts.symbol_tokens + UNSEEN).sum()
    held = docs.sparkSession.sparkContext.broadcast(counts.held)
    names = [f"v{i}" for i in range(2 * DIMENSIONS + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = symbols_of(held.value)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            line: list[int] = []
            for batch in batches:
                for text in utf8(batch.column(0)):
                    line.extend(map(symbols.__getitem__, tokens_of(text)))
                    while len(line) > STEP:
                        part = np.array(line[: STEP + 1])
                        yield part[:-1], part[1:]
                        del line[:STEP]
            if len(line) > 1:
                yield np.array(line[:-1]), np.array(line[1:])

        before, after, seen = train(pairs(), noise, 3)
        own = np.flatnonzero(seen)
        vectors = np.column_stack((before[own], after[own])).astype(float) * seen[own, None]
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(seen[own]), *map(pa.array, vectors.T)], ["symbol", "seen", *names])

    schema = "symbol long, seen long, " + ", ".join(f"{name} double" for name in names)
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
    found = found.groupBy("symbol").agg(*[(F.sum(name) / F.sum("seen")).alias(name) for name in names]).toPandas()
    vectors = np.zeros((SYMBOLS, len(names)), np.float32)
    vectors[found["symbol"]] = found[names]
    before, after, bias = vectors[:, :DIMENSIONS], vectors[:, DIMENSIONS:-1], vectors[:, -1] + np.log(noise)
    return normalised(before, after, bias.astype(np.float32))


def normalised(before: np.ndarray, after: np.ndarray, bias: np.ndarray) -> Model:
    """The model with every context's normaliser, from products of a block of contexts with all tokens."""
    sums = [np.log(np.exp(before[i : i + 512] @ after.T + bias).sum(axis=1)) for i in range(0, len(before), 512)]
    return Model(before, after, bias, np.concatenate(sums))


def log_probabilities(model: Model, context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's probability after its context, over all symbols."""
    return np.einsum("ij,ij->i", model.before[context], model.after[token]) + model.bias[token] - model.normaliser[context]


def score_texts(docs: DataFrame, counts: Counts, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every row of ``docs`` (``doc_id``, ``text``).

    ``base_score`` is the base-10 logarithm of the text's probability with add-one token counts, ``score``
    that of the model. NULL counts as empty, a text that is only its end. Rows that repeat a ``doc_id``
    keep a row each. Other columns are ignored; an empty table gives an empty result.

    A task knows the counts of frequent tokens. Rarer ones are joined with the table of all counts.
    """
    limit_arrow_rows(docs.sparkSession)
    spark, total = docs.sparkSession, counts.tokens + counts.distinct + 1
    shared = spark.sparkContext.broadcast((counts.held, model))
    #: What a token of a symbol has below its count: the symbol's tokens, distinct ones and one unseen.
    within = np.log10(counts.symbol_tokens + counts.symbol_distinct + 1.0)
    fields = ["row_no", "doc_id", "word", "n", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, model = shared.value
        symbols = symbols_of(held)
        base = {word: log10((n + 1) / total) for word, n in held.items()}
        inside = {word: log10(n + 1) for word, n in held.items()}
        for symbol, word in enumerate(list(held)[:FREQUENT]):
            inside[word] = 0.0
        below = within.copy()
        below[:FREQUENT] = 0
        end = symbols[END]
        for batch in batches:
            rare: tuple[list, list, list] = ([], [], [])
            scores = []
            for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(2))):
                tokens = tokens_of(text)
                own = np.fromiter(map(symbols.__getitem__, tokens), np.int64, len(tokens))
                times = Counter(tokens)
                unknown = [word for word in times if word not in held]
                for word in unknown:
                    rare[0].append(row), rare[1].append(word), rare[2].append(times.pop(word))
                value = 0.0
                for at in range(0, len(own), CHUNK):
                    part = own[at : at + CHUNK]
                    value += log_probabilities(model, np.concatenate(([own[at - 1] if at else end], part[:-1])), part).sum(dtype=float) / np.log(10)
                scores.append((
                    len(tokens), sum(times.values()), sum(base[word] * n for word, n in times.items()),
                    value - below[own].sum() + sum(inside[word] * n for word, n in times.items()),
                ))
            count, more = len(scores), len(rare[0])
            found = np.array(scores, float).reshape(-1, 4)
            gap = lambda kind, size: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), gap(pa.binary(), count), gap(pa.int64(), count), pa.array(found[:, 0].astype(int)),
                 pa.array(found[:, 1].astype(int)), pa.array(found[:, 2]), pa.array(found[:, 3])], fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rare[0], pa.int64()), gap(pa.int64(), more), pa.array(rare[1], pa.binary()), pa.array(rare[2], pa.int64()),
                 gap(pa.int64(), more), gap(pa.int64(), more), gap(pa.float64(), more), gap(pa.float64(), more)], fields)

    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "row_no long, doc_id long, word binary, n long, n_tokens long, n_known long, base_score double, score double"
    found = stage(rows.mapInArrow(run, schema), "scores")
    known = counts.table.where(F.col("n") < min(counts.held.values(), default=1)).select("word", F.col("n").alias("count"))
    rare = found.where("word IS NOT NULL").select("row_no", "word", "n").join(known, "word", "left")
    count = F.coalesce("count", F.lit(0))
    rare = rare.groupBy("row_no").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.log10((count + 1) / total) * F.col("n")).alias("more_base"), F.sum(F.log10(count + 1.0) * F.col("n")).alias("more_score"))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return found.where("word IS NULL").join(rare, "row_no", "left").select(
        "doc_id", "n_tokens", add("n_known", "more_known"), add("base_score", "more_base"), add("score", "more_score"))
