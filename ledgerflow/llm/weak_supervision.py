"""Text quality by weak supervision: rules vote or abstain, and nobody labels a text.

Expectation-maximisation finds how often each rule is right about good and about bad texts, from how the
rules agree. A text stays if it is probably good, where a plain filter would ask it to pass every rule.
All of it is DataFrame expressions; the driver holds two accuracies for each rule.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import SPACE, stage

#: Words of a window whose repetition counts.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: Each rule votes bad where its first condition holds, good where its second does, and abstains elsewhere.
RULES = {
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 3 * n_words AND 9 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "marks": ("n_marks > 0.15 * word_chars", "n_marks < 0.08 * word_chars"),
    "repeated_words": ("n_repeat_words > 0.1 * n_words", "n_repeat_words = 0 AND n_words >= 50"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines >= 3"),
}
#: Accuracies about good and about bad texts, and the share of good ones, before the first round.
START, GOOD = (0.9, 0.6), 0.8
ROUNDS, SETTLED = 50, 1e-4


class Model(NamedTuple):
    """Share of good texts, and how often each rule that votes is right about good and about bad ones."""

    good: float
    accuracies: dict[str, tuple[float, float]]


def repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, given ``windows`` as sorted ``(hash, place)``."""
    alike = lambda i, j: F.coalesce(F.get(windows, i)["hash"] == F.get(windows, j)["hash"], F.lit(False))
    repeated = F.filter(windows, lambda _, i: alike(i, i - 1) | alike(i, i + 1))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    add = lambda sum_, at: F.struct(at.alias("last"), (sum_["words"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words"))
    return F.aggregate(F.sort_array(repeated["place"]), start, add)["words"]


def add_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``STATISTICS`` of every whole text in place of columns of these names.

    Words have no white space; windows are compared by 64-bit hashes. A NULL text has none of anything.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.drop(*STATISTICS).withColumns({"_words": F.array_remove(F.split(text, SPACE + "+"), ""), "_lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).cast("long"),
        "_hashes": F.when(
            F.size("_words") >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])),
        ),
    }).drop("_words", "_lines")
    #: Only texts that repeat a window need its places.
    places = F.sort_array(F.transform("_hashes", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("place"))))
    rows = rows.withColumn("_windows", F.when(F.size("_hashes") > F.size(F.array_distinct("_hashes")), places)).drop("_hashes")
    rows = rows.withColumn("n_repeat_words", F.coalesce(repeated_words(F.col("_windows")), F.lit(0)).cast("long"))
    return rows.select(*[c for c in docs.columns if c not in STATISTICS], *STATISTICS)


def votes() -> dict[str, Column]:
    """Each rule's vote over the statistics: 1 for good, -1 for bad, 0 for none."""
    return {name: F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for name, (bad, good) in RULES.items()}


def good_probability(model: Model, voted: dict[str, Column]) -> Column:
    """Probability that a text is good, given its rules' votes."""
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for name, (good, bad) in model.accuracies.items():
        odds += F.when(voted[name] > 0, math.log(good / (1 - bad))).when(voted[name] < 0, math.log((1 - good) / bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fit_rules(statistics: DataFrame) -> Model:
    """Accuracies of the rules over all rows of ``statistics``.

    Texts with equal votes count as one row, so a round reads at most three to the power of the rules. One text
    of each kind that a rule is right about, and one that it is wrong about, are added, so no accuracy is 0 or 1.
    """
    patterns = stage(statistics.groupBy(*[vote.alias(name) for name, vote in votes().items()]).agg(F.count("*").alias("n")).coalesce(1), "votes")
    voted = {name: F.col(name) for name in RULES}
    model = Model(GOOD, {name: START for name in RULES})
    for _ in range(ROUNDS):
        found = patterns.withColumn("good", F.col("n") * good_probability(model, voted)).withColumn("bad", F.col("n") - F.col("good"))
        share = lambda part, whole: (F.coalesce(F.sum(part), F.lit(0.0)) + 1) / (F.coalesce(F.sum(whole), F.lit(0.0)) + 2)
        row = found.agg(
            share(F.col("good"), F.col("n")),
            *[share(F.when(voted[name] == sign, F.col(kind)), F.when(voted[name] != 0, F.col(kind)))
              for name in RULES for sign, kind in ((1, "good"), (-1, "bad"))],
        ).first()
        before, model = model, Model(row[0], dict(zip(RULES, zip(row[1::2], row[2::2]))))
        moved = [abs(a - b) for name in RULES for a, b in zip(before.accuracies[name], model.accuracies[name])]
        if max(moved) < SETTLED:
            break
    return model


def judge(statistics: DataFrame) -> DataFrame:
    """``statistics`` with ``good_probability``, ``base_failed`` and ``kept``.

    Texts of fewer than 10 words, or with over a fifth of their words in repeated windows, fail whatever the rules
    say. The rules learn from the others.
    """
    rows = statistics.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = rows.withColumn("good_probability", good_probability(fit_rules(rows.where("NOT base_failed")), votes()))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``text``) without its text, judged by rules that are fitted on all of them.

    NULL and empty texts fail. Repeated rows are judged one by one and count as often as they occur. Other columns
    stay, unless their name is that of a result. An empty table gives an empty result.
    """
    results = ("good_probability", "base_failed", "kept")
    statistics = stage(add_statistics(docs.drop(*results)).drop("text"), "statistics")
    return judge(statistics)
