"""How far the sources of a corpus differ in their use of words, language by language.

The vocabulary is put in an order in which terms with equal counts are neighbours, so a source's counts over
it make few runs. Two sources are compared run by run: where neither's count changes, one difference stands
for the whole stretch. The vocabulary is cut into blocks, so no task holds all of it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.ranks import rank_rows
from ledgerflow.llm.text import limit_arrow_rows, stage

#: ASCII letters and everything beyond ASCII, as UTF-8 bytes.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: A share's unit, and the occurrences that every term is taken to have beyond those counted.
UNIT, UNSEEN = 1_000_000_000, 5
#: Distinct terms that a task remembers while counting, and terms that are compared at once.
MEMORY, BLOCK = 500_000, 4096


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term, and documents with it. Every group has an empty term, too."""
    limit_arrow_rows(docs.sparkSession)
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, texts) in found.items():
                columns = [pa.array([lang] * len(times)), pa.array([source] * len(times)), pa.array(times.keys(), pa.binary()),
                           pa.array(times.values(), pa.int64()), pa.array([texts[term] for term in times], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                terms = TERM.findall(text.as_py().lower())
                times, texts = found[lang.as_py(), source.as_py()]
                times.update(terms)
                texts.update(set(terms))
            if sum(len(times) for times, _ in found.values()) > MEMORY:
                yield from counted()
        yield from counted()

    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(filled("lang").alias("lang"), filled("source").alias("source"), filled("text").cast("binary").alias("text"))
    partial = rows.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return partial.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def order_vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, all_n, place, terms)``: each language's terms of ``min_docs`` documents or more, those with equal counts side by side."""
    #: Terms with equal counts in every source share this mark.
    mark = F.bit_xor(F.xxhash64("source", "n")).alias("mark")
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("all_n"), mark, F.sum("docs").alias("docs"))
    ranked = rank_rows(terms.where(F.col("docs") >= min_docs).drop("docs"), "lang", ["all_n", "mark", "term"])
    return ranked.select("lang", "term", "all_n", F.col("rank").alias("place"), F.col("size").alias("terms"))


def share(n: str, total: str) -> Column:
    """A count's smoothed share of ``total`` in ``UNIT``, rounded down, plus one; exact for counts of any size."""
    return F.expr(f"1 + CAST({UNIT} AS DECIMAL(10,0)) * CAST({n} + {UNSEEN} AS DECIMAL(19,0)) DIV CAST({total} + {UNSEEN} * terms AS DECIMAL(19,0))")


def runs(places: np.ndarray, counts: np.ndarray, length: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a source's runs of equal counts start in a block of ``length`` terms, and each run's share of ``total``."""
    column = np.zeros(length, np.int64)
    column[places] = counts
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, np.array([1 + UNIT * (n + UNSEEN) // total for n in column[starts].tolist()], np.int64)


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of the differences of two sources' shares over a block, one product for each stretch without a change."""
    starts = np.union1d(a[0], b[0])
    of_a, of_b = (shares[np.searchsorted(at, starts, "right") - 1] for at, shares in (a, b))
    return int(np.abs(of_a - of_b) @ np.diff(starts, append=length))


def compare_block(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Each pair of sources with its difference over a block of up to ``size`` terms; a row without a place holds its source's total."""
    heads = rows[rows["place"] < 0].sort_values("source")
    terms, first = int(heads["terms"].iloc[0]), int(heads["block"].iloc[0]) * size
    length = min(size, terms - first)
    cells = dict(iter(rows[rows["place"] >= 0].groupby("source")))
    columns = []
    for source, total in zip(heads["source"], heads["n"]) if length else ():
        own = cells.get(source, rows.iloc[:0])
        columns.append(runs(own["place"].to_numpy(np.int64) - first, own["n"].to_numpy(np.int64), length, int(total) + UNSEEN * terms))
    names = heads["source"].tolist()
    found = [(rows["lang"].iloc[0], names[i], names[j], difference(columns[i], columns[j], length) if length else 0)
             for i, j in combinations(range(len(names)), 2)]
    return pd.DataFrame(found, columns=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, block: int = BLOCK) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs``.

    Part ``pair`` lists the language's other sources, the most different first: ``value`` sums the differences
    between both sources' shares of each term, in billionths. Part ``term`` lists up to ``top`` terms that the source
    uses more than the language as a whole does. Only terms that occur in ``min_docs`` documents of the language count.

    NULL in ``lang``, ``source`` or ``text`` reads as empty text. Repeated rows count as often as they occur. Other
    columns are ignored. A language without such terms has pairs of value 0; an empty table gives an empty result.
    ``block`` is the number of terms that are compared at once.
    """
    counts = stage(count_terms(docs), "terms")
    vocabulary = stage(order_vocabulary(counts, min_docs), "vocabulary")
    cells = stage(counts.select("lang", "source", "term", "n").join(vocabulary, ["lang", "term"]), "columns")
    sizes = vocabulary.groupBy("lang").agg(F.max("terms").alias("terms"), F.sum("all_n").alias("lang_total"))
    totals = counts.where("term = ''").select("lang", "source").join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    totals = stage(totals.join(sizes, "lang", "left").na.fill(0), "totals")

    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / block), F.lit(1)).cast("long") - 1)
    heads = totals.select("lang", F.explode(blocks).alias("block"), "source", F.lit(-1).cast("long").alias("place"), F.col("total").alias("n"), "terms")
    rows = heads.union(cells.select("lang", F.floor(F.col("place") / block), "source", "place", "n", "terms"))
    found = rows.groupBy("lang", "block").applyInPandas(lambda rows: compare_block(rows, block), "lang string, a string, b string, value long")
    found = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = found.select("lang", both.alias("side"), "value").select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")

    used = cells.drop("terms").join(totals, ["lang", "source"]).withColumn("value", share("n", "total") - share("all_n", "lang_total"))
    terms = used.where("n > 0 AND value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).where(F.col("rank") <= top))
