"""Mix sources to target weights, in fixed-length blocks of words dealt to output shards.

Each source's words, in a fixed order of its documents, are cut into blocks. Every shard draws how many
of its slots go to each source from a multinomial distribution. A source numbers its slots over all
shards and maps the numbers through a pseudorandom permutation of its blocks, again and again if it
repeats. Slots then find their words by a join on the block's index. All of it is DataFrame code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.text import WORD, number_rows, stage

#: Words to a block, slots to an output shard, and documents of a source that are numbered together.
BLOCK, SHARD_SLOTS, PART_ROWS = 256, 4096, 10_000
#: Rounds of the shuffle that orders a source's blocks.
SHUFFLE_ROUNDS = 48


class Source(NamedTuple):
    """One source's figures: its words, those the mix should take, its blocks and the slots it gets."""

    name: str | None
    words: int
    target: float
    blocks: int
    slots: int


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, repeats: float) -> dict[str | None, float]:
    """Split ``total`` by weight; no source gets over ``repeats`` times its size, the excess is shared again."""
    targets, open_sources = dict.fromkeys(sizes, 0.0), {name for name, size in sizes.items() if size}
    while open_sources and total > 0:
        unit = total / sum(weights[name] for name in open_sources)
        full = {name for name in open_sources if weights[name] * unit >= repeats * sizes[name]}
        for name in full or open_sources:
            targets[name] = repeats * sizes[name] if full else weights[name] * unit
            total -= targets[name]
        open_sources = open_sources - full if full else set()
    return targets


def in_turn(names: list[str | None], turns: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by code point, NULL last."""
    ordered = sorted(names, key=lambda name: (name is None, (name or "").encode()))
    return {name: turns[i % len(turns)] for i, name in enumerate(ordered)}


def word_counts(docs: DataFrame, place: str = "doc_id") -> DataFrame:
    """Stored ``(doc_id, source, size, place)``, one row for each pair of the first two; size is the number of words.

    The integer column ``place`` sets the order of a source's documents.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), F.col(place).cast("long").alias("place"))
    return stage(rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.min("place").alias("place")), "sizes")


def plan_sources(sizes: DataFrame, share: float, repeats: int, weights: dict[str | None, float] | None = None) -> list[Source]:
    """Targets of all sources. The driver holds one row for each source, as it does the weights."""
    words = {row["source"]: row["words"] for row in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = share_out(words, weights or in_turn(list(words)), share * sum(words.values()), repeats)
    planned = []
    for name in sorted(words, key=lambda name: (name is None, name or "")):
        blocks = -(-words[name] // BLOCK)
        slots = min(round(targets[name] * blocks / words[name]), repeats * blocks) if blocks else 0
        planned.append(Source(name, words[name], targets[name], blocks, slots))
    return planned


def source_table(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """The sources' figures as a table."""
    rows = []
    for number, source in enumerate(sources):
        values = {"number": number, "source": source.name, "source_size": source.words, "target": float(source.target),
                  "blocks": source.blocks, "slots": source.slots}
        kinds = {"source": "string", "target": "double", "number": "int"}
        rows.append(F.struct(*[F.lit(value).cast(kinds.get(key, "long")).alias(key) for key, value in values.items()]))
    empty = "array<struct<number:int,source:string,source_size:long,target:double,blocks:long,slots:long>>"
    return spark.range(1).select(F.inline(F.array(*rows) if rows else F.array().cast(empty)))


def pieces(sizes: DataFrame) -> DataFrame:
    """``(source, block, doc_id, start, length)``: the words of each document that lie in each block."""
    parts = F.lit(sizes.count() // PART_ROWS + 1)
    held = sizes.where("size > 0").withColumn("part", F.pmod(F.xxhash64("place"), parts))
    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = held.groupBy("source", "part").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("its_source"), F.col("part").alias("its_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = W.partitionBy("source", "part").orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    placed = held.withColumn("own", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(bases, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("part") == F.col("its_part")))
    placed = placed.select("source", "doc_id", "size", (F.col("base") + F.col("own")).alias("at"))
    cut = placed.select("*", F.explode(F.sequence(F.floor(F.col("at") / BLOCK), F.floor((F.col("at") + F.col("size") - 1) / BLOCK))).alias("block"))
    start = F.greatest(F.col("block") * BLOCK - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK - F.col("at"), F.col("size"))
    return cut.select("source", "block", "doc_id", start.alias("start"), (end - start).alias("length"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom order of 0 to ``size`` - 1; each ``key`` gives an order of its own.

    A swap-or-not shuffle: every round pairs the numbers up by their sum and swaps each pair or not, by a hash. So no two
    numbers ever meet, whatever the size, and a number finds its place without a table of the others.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, partner)) < 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def draw_slots(spark: SparkSession, sources: list[Source], seed: int) -> DataFrame:
    """``(shard, slot, source, draw, block)`` of every slot of the mix.

    Every slot draws its source by weight, so a shard's counts are multinomial. A source that draws
    more slots over all shards than it is due passes the last ones on to those that drew fewer.
    """
    total = sum(source.slots for source in sources)
    bounds = [sum(s.slots for s in sources[: i + 1]) for i in range(len(sources))]
    table = source_table(spark, sources)
    slots = spark.range(total).withColumn("shard", F.floor(F.col("id") / SHARD_SLOTS))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1)))
    number = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<long>"), lambda b: b <= drawn))
    slots = slots.withColumn("number", number)

    counts = slots.groupBy("shard", "number").agg(F.count("*").alias("n"))
    earlier = W.partitionBy("number").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    bases = counts.select("shard", "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    own = F.row_number().over(W.partitionBy("shard", "number").orderBy("id")) - 1
    slots = slots.withColumn("own", own).join(bases, ["shard", "number"]).select("id", "shard", "number", (F.col("base") + F.col("own")).alias("draw"))

    #: Slots over a source's due and those that others lack, each numbered through in order of the sources.
    got = table.join(counts.groupBy("number").agg(F.sum("n").alias("got")), "number", "left").withColumn("got", F.coalesce("got", F.lit(0)))
    so_far = W.orderBy("number").rowsBetween(W.unboundedPreceding, -1)
    over, short = F.greatest(F.col("got") - F.col("slots"), F.lit(0)), F.greatest(F.col("slots") - F.col("got"), F.lit(0))
    got = got.select("number", "got", "slots", short.alias("short"), F.coalesce(F.sum(over).over(so_far), F.lit(0)).alias("over_base"),
                     F.coalesce(F.sum(short).over(so_far), F.lit(0)).alias("short_base"))
    slots = slots.join(got.select("number", "slots", "over_base"), "number")
    passed = slots.where("draw >= slots").select("id", "shard", (F.col("over_base") + F.col("draw") - F.col("slots")).alias("turn"))
    taken = got.where("short > 0").select("number", "got", "short_base", F.explode(F.sequence(F.lit(0).cast("long"), F.col("short") - 1)).alias("i"))
    taken = taken.select("number", (F.col("got") + F.col("i")).alias("draw"), (F.col("short_base") + F.col("i")).alias("turn"))
    dealt = slots.where("draw < slots").select("id", "shard", "number", "draw").union(passed.join(taken, "turn").select("id", "shard", "number", "draw"))

    #: Every pass over a source has its own order.
    turn = F.floor(F.col("draw") / F.col("blocks"))
    block = permuted(F.pmod("draw", "blocks"), F.col("blocks"), F.lit(seed), F.col("number"), turn)
    return dealt.join(table, "number").select("shard", F.pmod("id", F.lit(SHARD_SLOTS)).alias("slot"), "source", "draw", block.alias("block"))


def mix(sizes: DataFrame, sources: list[Source], seed: int = 17) -> DataFrame:
    """``(shard, slot, source, draw, block, doc_id, start, length)``: the words that every slot of the mix holds.

    ``sizes`` comes from ``word_counts``, ``sources`` from ``plan_sources``. ``start`` counts the words
    of the document before the piece. Draws of a source below its number of blocks are its first pass.
    """
    slots = draw_slots(sizes.sparkSession, sources, seed)
    held = pieces(sizes).withColumnRenamed("source", "its_source").withColumnRenamed("block", "its_block")
    joined = slots.join(held, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("block") == F.col("its_block")))
    return joined.select("shard", "slot", "source", "draw", "block", "doc_id", "start", "length")


def words_taken(docs: DataFrame, share: float = 1.5, repeats: int = 2, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words of each document the mix takes.

    The mix is ``share`` times all words long. Without ``weights`` the sources weigh 3, 1 and 2 in turn.
    No document gives more than ``repeats`` times its words, and each source comes within a block or so of its
    target. The same rows always give the same mix. A NULL text has no words; a NULL source is a source
    of its own. Rows that repeat a ``doc_id`` and source count as one document. Other columns are
    ignored; an empty table gives an empty result.
    """
    sizes = word_counts(docs)
    sources = plan_sources(sizes, share, repeats, weights)
    taken = mix(sizes, sources).groupBy("doc_id", "source").agg(F.sum("length").alias("taken"))
    taken = taken.select(F.col("doc_id").alias("its_id"), F.col("source").alias("from_source"), "taken")
    figures = source_table(docs.sparkSession, sources).select(F.col("source").alias("its_source"), "source_size", "target")
    rows = sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("its_id")) & F.col("source").eqNullSafe(F.col("from_source")), "left")
    rows = rows.join(figures, F.col("source").eqNullSafe(F.col("its_source")))
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5, repeats: int = 2, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: one for each pass over a document, with the words it takes then.

    A document taken whole keeps its text as it is; of others the words not taken are left out, and ``n_chars``, if
    there is one, follows. Every row is a document of its own, whatever its ``doc_id``. One without words is in no block and goes.
    """
    rows = number_rows(docs)
    #: Numbers follow the files that rows come from; the order of documents must not.
    place = F.xxhash64(F.col("row.doc_id").cast("long"), F.col("row.text").cast("string"))
    sizes = word_counts(rows.select("doc_id", "row.text", "row.source", place.alias("place")), "place")
    sources = plan_sources(sizes, share, repeats, weights)
    blocks = source_table(docs.sparkSession, sources).select(F.col("source").alias("its_source"), "blocks")
    spans = mix(sizes, sources).join(blocks, F.col("source").eqNullSafe(F.col("its_source")))
    spans = spans.groupBy("doc_id", F.floor(F.col("draw") / F.col("blocks")).alias("copy")).agg(
        F.sum("length").alias("taken"), F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"))
    whole = sizes.select(F.col("doc_id").alias("its_id"), "size")
    spans = spans.join(whole, F.col("doc_id").eqNullSafe(F.col("its_id"))).select("its_id", F.when(F.col("taken") < F.col("size"), F.col("spans")).alias("spans"))
    joined = rows.join(spans, F.col("doc_id") == F.col("its_id"))
    return joined.select(*[cut_text(name) for name in docs.columns])


def cut_text(name: str) -> Column:
    """A column of ``row``, with ``text`` cut to the words of ``spans`` and ``n_chars`` counted again."""
    words = F.regexp_extract_all("row.text", F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    part = F.transform("spans", lambda s: F.array_join(F.slice(words, (s["start"] + 1).cast("int"), s["length"].cast("int")), ""))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(part, ""))
    return {"text": text, "n_chars": F.length(text)}.get(name, F.col("row")[name]).alias(name)
