"""The corpus operators against plain Python over small made-up texts, odd rows among them."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from ledgerflow.llm import (
    exact_dedup, fingerprints, fuse_filter, language, language_model, line_dedup, mixing, packing, quality, simhash, toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, its_id string, size string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def passage(seed: int, n: int) -> str:
    """Made-up prose."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [
    "", None, " \t\n", "one", "one two", passage(1, 80), passage(1, 80), passage(1, 80).replace(" ", "  ", 3), passage(1, 79) + " end", "a\nb\nc\nd",
    "x\na\nb\nc\nd", "a\na\na\na\na\na\na", "1234 !!", "Ça, c'est l'été (vraiment).", passage(2, 9000), passage(3, 40), "a\nb\nc\nd",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "en", [None, "b", "a"][i % 3], 0, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "en", "a", 0, "x", "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = [(r.doc_id, re.sub(r"[ \t-\r]+", " ", r.text or "")) for r in docs.collect()]
    groups = {text: [i for i, other in rows if other == text] for _, text in rows}
    found = exact_dedup.exact_duplicates(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 OR doc_id IS NULL")).collect()
    assert len(found) == len(rows)
    expected = Counter((i, min(groups[text], key=lambda x: (x is None, x)), len(groups[text])) for i, text in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.exact_duplicates(empty, empty).count() == 0


def test_large_batch_on_empty_snapshot_is_split(docs, empty, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_ROWS", 4)
    shards, screen = [], exact_dedup.screen
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, snapshot: shards.append(snapshot.shards) or screen(groups, snapshot))
    found = exact_dedup.exact_duplicates(empty, docs)
    assert found.count() == docs.count() and shards == [found.where("kept").count() // 4 + 1]


@pytest.mark.parametrize("n", [0, 1, 3, 1000, 70_000])
def test_fuse_filter(n):
    keys = np.random.default_rng(n).integers(0, 2**62, n, dtype=np.uint64) * np.uint64(2)
    table = fuse_filter.build(keys)
    assert fuse_filter.contains(table, keys).all()
    assert fuse_filter.contains(table, np.arange(1, 40_001, 2, dtype=np.uint64)).mean() < 0.01


def test_simhash_bits():
    text = b"The the THE the quick fox"
    words = text.lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(4)]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.simhash(b" \n") == 0


def linked(points: np.ndarray) -> list[int]:
    """Smallest index reachable over at most two bits, by comparing all pairs."""
    low = list(range(len(points)))
    for _ in points:
        new = [min(low[j] for j in np.flatnonzero(np.bitwise_count(points ^ p) <= 2)) for p in points]
        if new == low:
            return low
        low = new
    return low


@pytest.mark.parametrize("dense", [False, True])
def test_close_groups_in_any_density(dense, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(4)
    flips = rng.integers(0, 10 if dense else 64, (400, 4)).astype(np.uint64)
    base = np.zeros(400, np.uint64) if dense else np.repeat(rng.integers(0, 2**63, 100, dtype=np.uint64), 4)
    points = np.unique(base ^ np.bitwise_or.reduce(np.uint64(1) << flips, axis=1))
    assert simhash.close_groups(points, 2).tolist() == linked(points)
    nodes = simhash.build_tree(points[::3], 8, 2)
    index, shard = simhash.shards_of(points, nodes, 2)
    held = [set(shard[index == i]) for i in range(len(points))]
    for i, point in enumerate(points):
        assert all(held[i] & held[j] for j in np.flatnonzero(np.bitwise_count(points ^ point) <= 2))


def test_no_shard_holds_most_fingerprints():
    points = np.random.default_rng(8).integers(0, 2**64, 1_000_000, dtype=np.uint64)
    nodes = simhash.build_tree(points[: len(points) // simhash.SHARD_ROWS * simhash.SHARD_SAMPLE], simhash.SHARD_SAMPLE, 2)
    index, shard = simhash.shards_of(points, nodes, 2)
    assert np.bincount(shard).max() < 0.1 * len(points)
    assert len(index) < 8 * len(points)
    close = points ^ np.uint64(0b1001)
    both = [set(zip(*map(np.ndarray.tolist, simhash.shards_of(some[:2000], nodes, 2)))) for some in (points, close)]
    assert {i for i, _ in both[0] & both[1]} == set(range(2000))


def test_near_duplicates(docs, empty, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 4)
    monkeypatch.setattr(simhash, "SHARD_SAMPLE", 2)
    found = simhash.near_duplicates(docs).where("doc_id IS NOT NULL").orderBy("doc_id").collect()
    prints = np.array([r.simhash for r in found]).view(np.uint64)
    assert [r.component_id for r in found] == [found[i].doc_id for i in linked(prints)]
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_without_or_with_shared_ids_are_documents_of_their_own(spark):
    rows = [(1, passage(1, 80)), (None, passage(1, 80)), (None, passage(2, 80)), (None, passage(3, 300)), (7, passage(4, 80)), (7, passage(5, 80)), (6, passage(5, 80))]
    docs = spark.createDataFrame([(doc_id, text, "a") for doc_id, text in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    left = [row for row in rows if row not in (rows[1], rows[5])]
    assert kept.columns == docs.columns and sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in kept.collect())
    mixed = mixing.mixed_documents(kept, share=1, repeats=1).collect()
    assert sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in mixed)


def test_line_dedup(docs, empty):
    found = {r.doc_id: (r.removed_lines, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[9] == ([], TEXTS[9])
    assert found[10] == ([1, 2, 3, 4], "x")
    assert found[11] == ([3, 4, 5, 6], "a\na\na")
    assert found[16] == ([0, 1, 2, 3], "") and found[1] == ([], None)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_unique_text_stays_where_documents_share_an_id(spark):
    """Made-up lines; one of two documents with id 7 repeats an earlier text, the other does not."""
    rows = [(1, "a b\nc d\ne f"), (7, "a b\nc d\ne f"), (7, "g h\ni j\nk l"), (None, "a b\nc d\ne f"), (None, "m\nn\no")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    #: Without an id comes first, so its copy is the one that stays.
    expected = [(1, ""), (7, ""), (7, "g h\ni j\nk l"), (None, "a b\nc d\ne f"), (None, "m\nn\no")]
    assert sorted(map(str, [(r.doc_id, r.text) for r in found])) == sorted(map(str, expected))


def test_long_passages_go_wherever_they_start(spark):
    """Numbered words made up for the test, so that every run is unique unless copied."""
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    shared = [own(100 + i, 51) for i in range(30)]
    rows = [(i, f"{own(i, 20)} {text} {own(50 + i, 9)}") for i, text in enumerate(shared)]
    rows += [(1000 + i, f"{own(200 + i, i)}\n{text.replace(' ', chr(10), i % 2)} {own(300 + i, 30)}\nend") for i, text in enumerate(shared)]
    rows += [(2000, own(400, 60)), (2001, f"before\n{own(400, 60)}\nafter"), (2002, own(0, 20) + " short")]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    for i, text in enumerate(shared):
        assert found[i].text == texts[i]
        left = found[1000 + i].text.split()
        assert len(set(left) & set(text.split())) <= 24
        assert [w for w in left if w not in text.split()] == [w for w in texts[1000 + i].split() if w not in text.split()]
    assert found[2000].text == texts[2000]
    assert (found[2001].removed_lines, found[2001].text) == ([1], "before\nafter")
    assert found[2002].text == texts[2002]


def test_mixing(docs, empty, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 16)
    monkeypatch.setattr(mixing, "PART_ROWS", 4)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 8)
    found = mixing.words_taken(docs)
    assert found.where("taken > 2 * size").count() == 0
    for row in found.groupBy("source_size", "target").agg({"taken": "sum", "size": "sum"}).collect():
        assert row["sum(size)"] == row.source_size and abs(row["sum(taken)"] - row.target) <= 32
    assert sorted(map(str, found.collect())) == sorted(map(str, mixing.words_taken(docs).collect()))
    assert mixing.words_taken(empty).count() == 0
    whole = docs.where("doc_id < 16")
    mixed = mixing.mixed_documents(whole)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == mixing.words_taken(whole).agg({"taken": "sum"}).first()[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 997, 4096])
def test_blocks_are_shuffled_without_loss(spark, size):
    place = lambda key: mixing.permuted(F.col("id"), F.lit(size), F.lit(key)).alias(f"k{key}")
    rows = spark.range(size).select(place(1), place(2)).collect()
    for column in zip(*rows):
        assert sorted(column) == list(range(size))
    if size > 900:
        steps = {(b - a) % size for (a, _), (b, _) in zip(rows, rows[1:])}
        assert len(steps) > size / 2 and sum(a == b for a, b in rows) < 12


def test_share_out_reshares_what_small_sources_cannot_give():
    assert mixing.share_out({"a": 10, "b": 100, None: 0}, {"a": 3, "b": 1, None: 2}, 165, 2) == {"a": 20.0, "b": 145.0, None: 0.0}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")
def test_packing_round_trip(docs, empty):
    whole = Tokenizer.from_file(TOKENIZER)
    for text in [*filter(None, TEXTS), "don't (x), y). 'tis ÉCOLE!!! naïve... a_b 3.14% œuvre, end’s »."]:
        assert packing.WordIds(TOKENIZER).encode(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    rows = packing.pack(docs, TOKENIZER).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)
    assert packing.pack(empty, TOKENIZER).count() == 0


def fewest_bins(sizes: list[int], room: int) -> int:
    """Exact minimum by trying every bin for every piece."""

    def place(i: int, bins: tuple[int, ...]) -> int:
        if i == len(sizes):
            return len(bins)
        options = {tuple(sorted((*bins[:k], left - sizes[i], *bins[k + 1 :]))) for k, left in enumerate(bins) if left >= sizes[i]}
        return min(place(i + 1, option) for option in {*options, tuple(sorted((*bins, room - sizes[i])))})

    return place(0, ())


def test_bin_completion_finds_the_optimum():
    for seed in range(60):
        sizes = np.random.default_rng(seed).integers(1, 21, 7).tolist()
        found = packing.complete_bins(Counter(sizes), 20)
        assert Counter(x for times, filling in found for x in filling * times) == Counter(sizes)
        assert all(sum(filling) <= 20 for _, filling in found)
        assert sum(times for times, _ in found) == fewest_bins(sizes, 20)


def test_bin_completion_branches_where_the_best_fit_fails():
    pieces = Counter({49: 1, 48: 1, 41: 1, 40: 1, 38: 1, 37: 2, 35: 1, 34: 1, 33: 1, 26: 2, 17: 1})
    found = packing.complete_bins(pieces, 100)
    assert Counter(x for times, filling in found for x in filling * times) == pieces
    assert max(sum(filling) for _, filling in found) <= 100
    assert [sum(times for times, _ in bins) for bins in (packing.fill_greedily(pieces, 100), found)] == [6, 5]


def test_fingerprints_follow_shared_text():
    base, other = passage(5, 600).encode(), b" ".join(str(i).encode() for i in range(900))
    found = fingerprints.fingerprint_texts([base, b"in front " + base, other, b"", base])
    like = fingerprints.likeness.func(*[[row.tobytes() for row in side] for side in (found[[0, 0, 0, 3]], found[[1, 2, 4, 3]])])
    assert like[0] > 0.9 and like[1] < 0.1 and like[2] == 1 and like[3] == 1


def test_fingerprint_column(docs, empty):
    found = fingerprints.add_fingerprints(docs, "text", "size").collect()
    assert len({bytes(r.size) for r in found if r.doc_id in (9, 16)}) == 1 and all(len(r.size) == fingerprints.SLOTS for r in found)
    assert fingerprints.add_fingerprints(empty, "text", "print").count() == 0


def test_languages(spark, docs, empty):
    """Invented languages told apart by their letters."""
    rng = np.random.default_rng(6)
    word = lambda letters: "".join(rng.choice(list(letters), rng.integers(2, 6)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    rows = [(i, text("abcde" if i % 2 else "vwxyz", 60), "one" if i % 2 else "two") for i in range(60)]
    langs, model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tried = [(i, text("abcde", 90) + " " + text("vwxyz", 30)) for i in range(5)] + [(9, "12 ?"), (10, None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(tried, "doc_id long, text string"), langs, model).collect()}
    assert all(found[i].lang_pred == "one" and abs(found[i].score - 0.75) < 0.15 for i in range(5))
    assert found[9].lang_pred == found[10].lang_pred == "und"
    assert language.identify(docs, [], model[:, :0]).where("lang_pred <> 'und'").count() == 0
    assert language.identify(empty, langs, model).count() == 0 and language.learn_languages(empty)[0] == []


def test_toxic_terms():
    """Insults made up for the test, plain and disguised."""
    lexicon = toxicity.matcher({})
    weight = lambda text: toxicity.toxic_weight(text, lexicon)
    assert weight("You idiot!") == weight("you 1D10T") == weight("you іdiоt") == weight("an ｉdíot.") == 2
    assert weight("idiotproofing") == weight("a trash can") == weight("") == 0 and weight("trash, scum") == 3


def test_toxicity_and_quality_scores(spark, docs, empty):
    rows = [(i, passage(i, 60) + (" you worthless moron" if i % 4 == 0 else "") + (" !!! $$$ ###" * 40 if i % 3 == 0 else "")) for i in range(240)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(240)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    labelled = toxicity.labelled_ids(labels)
    features = toxicity.add_toxicity_features(known, toxicity.learn_terms(known, labelled))
    score = toxicity.toxicity_score(toxicity.fit_toxicity(features, labelled))
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in features.select("doc_id", score.alias("score")).collect())
    statistics = quality.add_statistics(known)
    score = quality.quality_score(*quality.fit_rules(statistics, labels))
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in statistics.select("doc_id", score.alias("score")).collect())
    assert quality.fit_rules(quality.add_statistics(empty), labels) == ([], 0.0)
    assert quality.add_statistics(docs).select(score.alias("score")).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.learn_terms(empty, labelled) == {}


def test_rare_toxic_words_are_learned_among_many_frequent_ones(spark):
    """An insult made up for the test, in fewer toxic texts than 20,100 ordinary words."""
    ordinary = " ".join(map("".join, islice(product("abcdefghjk", repeat=5), 20_100)))
    rows = [(i, ordinary + (" zorgbat" if i < 15 else "")) for i in range(40)]
    labelled = spark.createDataFrame([(i, int(i < 20), True) for i in range(40)], "doc_id long, toxic int, teaches boolean")
    assert list(toxicity.learn_terms(spark.createDataFrame(rows, "doc_id long, text string"), labelled)) == ["zorgbat"]


def test_language_model(spark, docs, empty):
    rows = [(i, " ".join(["red green blue"] * 40 if i % 2 else ["uno dos tres"] * 40)) for i in range(40)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    counts = language_model.count_tokens(known)
    assert (counts.tokens, counts.distinct) == (40 * 121, 7)
    model = language_model.fit_model(known, counts)
    every = np.arange(language_model.SYMBOLS)
    assert abs(np.exp(language_model.log_probabilities(model, np.full_like(every, 2), every)).sum() - 1) < 1e-3
    found = language_model.score_texts(known, counts, model).collect()
    assert all(r.n_tokens == r.n_known == 121 and r.score > r.base_score for r in found)
    odd = {r.doc_id: r for r in language_model.score_texts(docs, counts, model).collect()}
    assert odd[0].n_tokens == odd[1].n_tokens == 1 and odd[4].n_known == 1
    assert abs(odd[3].base_score - np.log10(41 / 4848) - np.log10(1 / 4848)) < 1e-9
    assert language_model.score_texts(empty, counts, model).count() == 0
    nothing = language_model.count_tokens(empty)
    assert language_model.score_texts(docs, nothing, language_model.fit_model(empty, nothing)).count() == docs.count()


def test_unlabelled_documents_stay(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *range(len(TEXTS))} - {0, 1, 2, 12}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")
def test_pipeline_stages(spark, docs, empty):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
        assert stage(spark, empty, "").count() == 0
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {0, 1, 2, 6, 7, 12} and ids <= {None, *range(len(TEXTS))}
    assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() >= kept.count()
