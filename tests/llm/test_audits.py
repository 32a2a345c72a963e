"""Weak supervision, the Merkle manifest and the source comparison against plain Python, over small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import divergence, merkle, weak_supervision

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, kept string"
WORDS = "alpha Beta gamma delta épsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = ["", None, " \t\n", "one", "one two\nthree", "a\n\nb \na\r\nb ", "x # y\x0b$$ | z", prose(1, 9000), "same words here again now\n" * 4, "Ça, c'est l'été."]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i, 5 + i) for i in range(90)] + [prose(i, 30).replace(" ", " ## ") for i in range(8)]
    rows = [(i, text, [None, "en", "de", ""][i % 4], [None, "a", "", "b", "a", "a"][i % 6], i * 3 if i % 5 else None, "r", "k") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], rows[-1], (None, "no id", "en", "a", 0, "r", "k")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(docs, empty):
    found = weak_supervision.add_statistics(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        assert statistics(row.text) == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
    assert weak_supervision.judge_texts(empty).count() == 0


def test_rules_find_the_odd_kind_without_labels(spark):
    """Made-up clean texts stay; made-up texts full of symbols go, though they pass all the other rules."""
    clean = [(i, prose(i, 60 + i % 30)) for i in range(300)]
    marked = [(1000 + i, prose(i, 60).replace(" ", "### ")) for i in range(30)]
    found = weak_supervision.judge_texts(spark.createDataFrame(clean + marked, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in clean}
    assert all((r.good_probability > 0.5) == (r.doc_id < 1000) for r in found)


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """A tree's root, and the siblings left and right of every leaf's ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            first = place - place % 3
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        at = [place // 3 for place in at]
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected_proofs(rows) -> tuple[str, Counter]:
    key = lambda r: (r.source is not None, (r.source or "").encode())
    rows = sorted(rows, key=lambda r: (*key(r), r.doc_id is not None, r.doc_id or 0, leaf(r)))
    groups = [list(group) for _, group in groupby(rows, key)]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    return root, Counter(
        (r.doc_id, leaf(r), subroot, h(*[left + right for left, right in path + top]))
        for group, (subroot, paths), top in zip(groups, trees, tops) for r, path in zip(group, paths)
    )


@pytest.mark.parametrize("keep", ["true", "source = 'a'", "doc_id = 7", "doc_id IN (1, 2)", "doc_id < 40"])
def test_manifest(docs, keep):
    docs = docs.where(keep)
    root, expected = expected_proofs(docs.collect())
    altered = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    manifest = merkle.build_manifest(docs.select("doc_id", "source", merkle.leaf_digest().alias("digest"), merkle.leaf_digest(text=altered).alias("other"), "text"))
    assert manifest.root == root
    found = manifest.proofs.select("*", merkle.proof_digest().alias("proof"), merkle.fold("digest").alias("folded"), merkle.fold("other").alias("refolded")).collect()
    assert Counter((r.doc_id, r.digest, r.subroot, r.proof) for r in found) == expected
    assert all(r.folded == root for r in found)
    assert all((r.refolded == root) == (r.text is None or r.doc_id is None or r.doc_id % 2 == 1) for r in found)


def test_manifest_of_nothing(empty):
    manifest = merkle.build_manifest(empty.select("doc_id", "source", merkle.leaf_digest().alias("digest")))
    assert manifest.root is None and manifest.proofs.count() == 0


def expected_divergence(rows, min_docs: int, top: int) -> set[tuple]:
    counts, texts = {}, {}
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        texts.setdefault(lang, Counter()).update(set(terms))
    found = set()
    for lang, sources in counts.items():
        kept = [term for term, n in texts[lang].items() if n >= min_docs]
        share = lambda times: {t: 1 + 10**9 * (times[t] + 5) // (sum(times[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole, shares = share(sum(sources.values(), Counter())), {source: share(times) for source, times in sources.items()}
        for source, p in shares.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(p[t] - whole[t], t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize(("min_docs", "top"), [(3, 50), (12, 2), (1000, 50)])
def test_source_divergence(docs, min_docs, top, monkeypatch):
    monkeypatch.setattr(divergence, "MEMORY", 5)
    found = divergence.source_divergence(docs, min_docs, top, block=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected_divergence(docs.collect(), min_docs, top)


def test_source_divergence_of_nothing(empty):
    assert divergence.source_divergence(empty).count() == 0
