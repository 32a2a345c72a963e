"""Language identification as a mixture: the share of each language in a text, found by EM.

Learning counts hashed byte 4-grams by language. A text is cut into stretches of a few words, each in
one language. Expectation-maximisation over their likelihoods estimates the languages' shares, and a
penalised likelihood says how many languages the text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import limit_arrow_rows, utf8

#: Hashed n-grams, words to a stretch, EM rounds and bytes of text handled at once.
GRAMS, STRETCH, ROUNDS, CHUNK = 1 << 16, 8, 12, 1 << 18
#: Added to every count, so that no n-gram rules a language out.
SMOOTHING = 0.5
#: Bytes that are not letters count as spaces; bytes of other scripts stay.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
UNKNOWN = "und"


def gram_codes(text: np.ndarray) -> np.ndarray:
    """Hash of the four bytes that end at each place, from 0 to ``GRAMS - 1``."""
    padded = np.concatenate((np.full(3, 32, np.uint8), text)).astype(np.uint32)
    packed = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    return packed * np.uint32(0x9E3779B1) >> np.uint32(16)


def chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Lower-case letters of some rows at a time: first row, row after the last, bytes, and where each text starts.

    A space ends every text. A long text has a chunk of its own.
    """
    texts, first, size = [], 0, 0
    for i, text in enumerate(utf8(pc.utf8_lower(batch.column(column)))):
        texts.append(text)
        size += len(text)
        if size > CHUNK or i == batch.num_rows - 1:
            starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
            yield first, i + 1, LETTERS[np.frombuffer(b" ".join(texts) + b" ", np.uint8)], starts
            texts, first, size = [], i + 1, 0


def count_grams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over whole texts of ``docs`` (``text``, ``lang``); a task first sums its own."""
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, last, text, starts in chunks(batch, 0):
                owners = np.repeat(langs[first:last], np.diff(starts, append=len(text)))
                codes = gram_codes(text)
                for lang in set(langs[first:last]):
                    counts[lang] = counts.get(lang, 0) + np.bincount(codes[owners == lang], minlength=GRAMS)
        for lang, own in counts.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(own[grams])], ["lang", "gram", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` and the log-likelihood of each n-gram in each, from all rows with text and ``lang``.

    The model's size is set by the number of languages and of hashed n-grams, not by the corpus.
    """
    found = count_grams(docs.where("text IS NOT NULL AND lang IS NOT NULL")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((GRAMS, len(langs)), SMOOTHING)
    counts[found["gram"], np.searchsorted(langs, found["lang"])] += found["n"] if len(found) else 0
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def language_shares(likelihoods: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's share of each language; ``starts`` says where the texts' rows of ``likelihoods`` begin.

    A text's languages are taken from the largest share down for as long as each gains more likelihood
    than its penalty, half the logarithm of the number of stretches. Shares are estimated again among them.
    """
    sizes = np.diff(starts, append=len(likelihoods))
    owner = np.repeat(np.arange(len(starts)), sizes)
    scaled = np.exp(likelihoods - likelihoods.max(axis=1, keepdims=True))

    def estimate(shares: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            belongs = scaled * shares[owner]
            belongs /= np.maximum(belongs.sum(axis=1, keepdims=True), 1e-30)
            shares = np.add.reduceat(belongs, starts, axis=0) / sizes[:, None]
        return shares

    n = likelihoods.shape[1]
    free = estimate(np.full((len(starts), n), 1 / n))
    order = np.argsort(-free, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    best, kept = np.full(len(starts), -np.inf), np.ones(len(starts), int)
    for k in range(1, n + 1):
        shares = np.where(rank < k, free + 1e-6, 0)
        shares /= shares.sum(axis=1, keepdims=True)
        fit = np.add.reduceat(np.log(np.maximum((scaled * shares[owner]).sum(axis=1), 1e-30)), starts) - k * np.log(sizes + 1) / 2
        better = fit > best
        best, kept = np.where(better, fit, best), np.where(better, k, kept)
    chosen = np.where(rank < kept[:, None], free + 1e-6, 0)
    return estimate(chosen / chosen.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of columns of those names: the main language and its share.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if no language was
    learned. Ties go to the language that sorts first. Every other column stays; an empty table stays empty.
    """
    limit_arrow_rows(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")
    names = np.array([*langs, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for first, last, text, starts in chunks(batch, at):
                spaces = np.flatnonzero(text == 32)
                words = spaces[np.diff(spaces, prepend=-1) > 1] + 1
                #: Stretches end after every few words and with each text; they start where the last one ended.
                cuts = np.union1d(starts, words[STRETCH - 1 : -1 : STRETCH]) if len(words) else starts
                cuts = cuts[cuts < len(text)]
                sums = np.add.reduceat(model[gram_codes(text)], cuts, axis=0) if langs else np.zeros((len(cuts), 1))
                shares = language_shares(sums, np.searchsorted(cuts, starts))
                found.append(shares.argmax(axis=1))
                scores.append(shares.max(axis=1))
            lang = names[np.concatenate(found)] if found else names[:0]
            score = np.clip(np.concatenate(scores), 0, 1).astype(float) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    read = docs.mapInArrow(run, schema)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    return read.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)})
