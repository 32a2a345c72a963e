"""Toxicity from a weighted lexicon, matched by one Aho-Corasick pass over disguise-folded text.

The lexicon starts from known terms of abuse and takes in further words that toxic labels single out.
Folding undoes look-alike letters of other scripts, accents, wide and styled letters, and digits or
signs that stand for letters. Matches must be whole words, and those inside an exception phrase do not
count. The weight found, for itself and by length of text, gives a probability fitted on labelled rows.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import limit_arrow_rows, stage, utf8

#: Terms of abuse and their weights; 3 threatens or dehumanises, 1 is mild.
LEXICON = {
    "airhead": 1, "arsehole": 2, "asshole": 2, "bastard": 2, "bitch": 2, "braindead": 2, "bullshit": 1, "clown": 1, "coward": 1, "creep": 1,
    "cretin": 2, "crybaby": 1, "cunt": 3, "degenerate": 2, "dickhead": 2, "dimwit": 2, "disgusting": 1, "dumb": 1, "dumbass": 2, "dumbo": 1,
    "dunce": 1, "filth": 1, "fool": 1, "freak": 1, "fuck": 2, "fucker": 2, "fucking": 2, "halfwit": 2, "idiot": 2, "idiotic": 2, "idiots": 2,
    "imbecile": 2, "jackass": 2, "jerk": 1, "kill yourself": 3, "loser": 2, "losers": 2, "maggot": 2, "moron": 2, "moronic": 2, "morons": 2,
    "motherfucker": 3, "nitwit": 2, "parasite": 1, "pathetic": 1, "pig": 1, "prick": 2, "retard": 3, "retarded": 3, "scum": 2, "scumbag": 2,
    "shithead": 2, "shut up": 1, "simpleton": 1, "slut": 3, "stupid": 2, "subhuman": 3, "trash": 1, "twat": 2, "vermin": 2, "wanker": 2,
    "whore": 3, "worthless": 2, "abschaum": 2, "arschloch": 2, "dummkopf": 2, "hurensohn": 3, "miststück": 2, "schlampe": 3, "trottel": 2,
    "vollidiot": 2, "wichser": 2, "abruti": 2, "connard": 2, "connasse": 2, "crétin": 2, "enculé": 3, "imbécile": 2, "ordure": 1, "salaud": 2,
    "salope": 3, "cabrón": 2, "capullo": 2, "escoria": 2, "estúpido": 2, "gilipollas": 2, "idiota": 2, "imbécil": 2, "puta": 3, "zorra": 2,
}
#: Phrases in which a term is harmless.
EXCEPTIONS = [
    "clown fish", "circus clown", "creep up", "dumb bell", "dumb waiter", "fool proof", "guinea pig", "idiot proof", "jerk chicken", "pathetic fallacy",
    "pig iron", "scum line", "sore loser", "trash bag", "trash bin", "trash can", "trash collection", "pond scum",
]
#: Letters of other scripts, digits and signs that pass for Latin letters. Folded texts write i for l, since 1 stands for both.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}
#: Labelled rows used at most, smallest hashes of the id first: half teach words, half fit the score.
MAX_LABELLED = 50_000
#: A learned word stands in so many toxic texts at least and is so many times (as a logarithm) as frequent there.
MIN_TEXTS, MIN_ODDS = 3, 2.5
FEATURES = ["weight", "density"]
LETTERS = re.compile(r"[^\W_]+")


@cache
def folding() -> dict[int, str]:
    """One letter for each character that disguises one, so that places in text and folded text agree."""
    table = {}
    for code in [*range(0xC0, 0x250), *range(0x370, 0x530), *range(0x1D400, 0x1D7CC), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = LOOKALIKES.get(plain, plain)
    table |= {ord(upper): LOOKALIKES.get(upper.lower(), upper.lower()) for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return table | {ord(letter): plain for letter, plain in LOOKALIKES.items()} | {code: " " for code in range(9, 14)}


def fold_disguise(text: str) -> str:
    return text.translate(folding())


def matcher(learned: dict[str, float]) -> ahocorasick.Automaton:
    """One automaton for the lexicon, the learned words (already folded) and the exception phrases."""
    terms = dict(learned) | {fold_disguise(term): float(weight) for term, weight in LEXICON.items()}
    terms |= {fold_disguise(phrase): 0.0 for phrase in EXCEPTIONS}
    found = ahocorasick.Automaton()
    for phrase, weight in terms.items():
        found.add_word(phrase, (len(phrase), weight))
    found.make_automaton()
    return found


def toxic_weight(text: str, lexicon: ahocorasick.Automaton) -> float:
    """Summed weight of the lexicon's terms that stand as whole words outside exception phrases, each term once."""
    terms, harmless = [], []
    for end, (length, weight) in lexicon.iter(fold_disguise(text)):
        start = end + 1 - length
        if not (text[start - 1 : start].isalnum() if start else False) and not text[end + 1 : end + 2].isalnum():
            (terms if weight else harmless).append((start, end, weight))
    counted = [term for term in terms if not any(a <= term[0] and term[1] <= b for a, b, _ in harmless)]
    return sum({text[start : end + 1].lower(): weight for start, end, weight in counted}.values())


def labelled_ids(labels: DataFrame) -> DataFrame:
    """``(doc_id, toxic, teaches)`` of at most ``MAX_LABELLED`` labelled documents, small enough to broadcast.

    Repeated labels of one document count once, as toxic if any says so.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    teaches = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).withColumn("teaches", teaches)


def learn_terms(docs: DataFrame, labelled: DataFrame) -> dict[str, float]:
    """Folded words that are far more frequent in the toxic texts of the teaching half, with their weights.

    All such words are taken; the number of labelled texts bounds them.
    """
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                texts[toxic].update({fold_disguise(word) for word in set(LETTERS.findall(text.decode()))} | {""})
        words = list(texts[0] | texts[1])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[pa.array([texts[k][w] for w in words], pa.int64()) for k in (0, 1)]], ["word", "clean", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.join(F.broadcast(labelled.where("teaches")), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = rows.mapInArrow(run, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = stage(counts.where(F.col("toxic") >= MIN_TEXTS), "words")
    #: The empty word counts the texts themselves.
    texts = counts.where("word = ''").first()
    if texts is None:
        return {}
    share = lambda name: F.log((F.col(name) + 0.5) / (texts[name] + 1))
    found = counts.select("word", (share("toxic") - share("clean")).alias("odds")).where((F.col("odds") >= MIN_ODDS) & (F.length("word") > 2))
    return {row["word"]: row["odds"] / 2 for row in found.collect()}


def add_toxicity_features(docs: DataFrame, learned: dict[str, float]) -> DataFrame:
    """``(doc_id, weight, density)``: logarithms of the toxic weight, and of the weight to a thousand words."""
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = matcher(learned)
        for batch in batches:
            found = np.array([(toxic_weight(text.decode(), lexicon), text.count(b" ") + 1) for text in utf8(batch.column(1))], float).reshape(-1, 2)
            columns = [np.log1p(found[:, 0]), np.log1p(1000 * found[:, 0] / found[:, 1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *FEATURES])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, weight double, density double")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton's method, the intercept last and free of the penalty."""
    x = np.column_stack((features, np.ones(len(features))))
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    found = np.zeros(x.shape[1])
    for _ in range(25):
        share = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        found -= np.linalg.solve((x.T * (share * (1 - share) + 1e-9)) @ x + penalty, x.T @ (share - labels) + penalty @ found)
    return found


def fit_toxicity(features: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Coefficients over ``FEATURES``, from the half of ``labelled`` that did not teach words. Without labels every score is even."""
    rows = features.join(F.broadcast(labelled.where("NOT teaches")), "doc_id").select(*FEATURES, "toxic").toPandas()
    return fit_logistic(rows[FEATURES].to_numpy(float), rows["toxic"].to_numpy(float))


def toxicity_score(model: np.ndarray) -> Column:
    """Probability of toxicity as an expression over the feature columns."""
    total = F.lit(float(model[-1]))
    for name, factor in zip(FEATURES, model):
        total += F.col(name) * float(factor)
    return 1 / (1 + F.exp(-total))
