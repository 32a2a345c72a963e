"""Text quality by a sparse ensemble of rules, compiled into Spark column expressions.

Shallow trees are grown over statistics of labelled texts. Every path from a root is a rule, a
conjunction of thresholds. A lasso logistic regression keeps the few rules that matter, and their
weighted sum becomes a plain expression over the statistics' columns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import limit_arrow_rows, stage, utf8

#: Words, mean length of a word, and shares: capitals among ASCII letters, digits and marks among bytes, marks that
#: end a word, distinct words, words that repeat the one before, and distinct lines.
STATISTICS = ["words", "word_length", "capitals", "digits", "marks", "marked_ends", "distinct_words", "repeats", "distinct_lines"]
TREES, DEPTH, LASSO, SEED = 12, 3, 0.002, 5
BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)

#: Byte classes: capital 1, other ASCII letter 2, digit 3, mark 4, space or control 0, parts of other letters 5.
CLASSES = np.array(
    [5 if b >= 128 else 1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 else 3 if 48 <= b <= 57 else 4 if 33 <= b <= 126 else 0 for b in range(256)], np.uint8)


class Rule(NamedTuple):
    """Thresholds that all must hold, each ``(statistic, over, threshold)``, and the rule's weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS``; a text without words has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = CLASSES[np.frombuffer(text, np.uint8)]
    kinds = np.bincount(data, minlength=6)
    ends = np.count_nonzero((data[:-1] == 4) & (data[1:] == 0)) + int(data[-1] == 4)
    lines, n = text.split(b"\n"), len(words)
    return [
        n, (len(text) - kinds[0]) / n, kinds[1] / max(1, kinds[1] + kinds[2]), kinds[3] / len(text), kinds[4] / len(text), ends / n,
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
    ]


def add_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text; NULL counts as empty."""
    limit_arrow_rows(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(text) for text in utf8(batch.column(1))], float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


def holds(rule: Rule) -> Column:
    """Whether all of a rule's thresholds hold, as a column expression."""
    return reduce(and_, [F.col(name) > at if over else F.col(name) <= at for name, over, at in rule.terms])


def tree_rules(tree: str) -> Iterator[Rule]:
    """Every path from the root of a fitted tree, given as its description, down to some node.

    A branch is a line such as ``If (feature 3 <= 0.5)``, indented by one space more than the branch above.
    """
    path: list[tuple[str, bool, float]] = []
    for indent, feature, sign, at in BRANCH.findall(tree):
        path[len(indent) - 2 :] = [(STATISTICS[int(feature)], sign == ">", float(at))]
        yield Rule(tuple(path), 1.0)


def fit_rules(statistics: DataFrame, labels: DataFrame) -> tuple[list[Rule], float]:
    """Rules with their weights, and the intercept, learned from ``labels`` (``doc_id``, ``quality``).

    Repeated labels of one document count once, as good if any says so. Labels of a single kind, or none,
    give no rules and an intercept for their share.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = stage(statistics.join(known, "doc_id"), "labelled")
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < count:
        return [], math.log((good + 1) / (count - good + 1))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return [], math.log((good + 1) / (count - good + 1))
    fired = rows.select("label", *[holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(vectors)
    kept = [Rule(rule.terms, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight]
    return kept, float(lasso.intercept)


def quality_score(rules: list[Rule], intercept: float) -> Column:
    """Probability of good quality: the rules as one expression over the statistics' columns."""
    total = F.lit(intercept)
    for rule in rules:
        total += F.when(holds(rule), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
