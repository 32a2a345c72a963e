"""Turn raw documents into packed training sequences, in five stages.

Each stage takes all documents that the one before kept, and stores what it keeps itself. All stages
but the last return the columns they were given. A ``doc_id`` may be NULL or repeat: rows with different
texts are documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, language, mixing, packing, simhash
from ledgerflow.llm.text import fold, number_rows, split_by_ids, stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter, NULL texts among them.

    A NULL ``lang`` is filled with the language found. If no row has a ``lang`` to learn from, only documents
    without a letter go and ``lang`` stays NULL.
    """
    langs, model = language.learn_languages(docs)
    if not langs:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    #: Other columns may have any name, even those of the results.
    plain = docs.toDF(*[name if name in ("text", "lang") else f"column_{i}" for i, name in enumerate(docs.columns)])
    found = language.identify(plain, langs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*plain.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by ``doc_id``, of those whose texts are equal up to white space."""
    late = fold("doc_id", 2) == 1
    found = exact_dedup.exact_duplicates(docs.where(~late), docs.where(late))
    same = found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
    marks = stage(same.where("NOT stays OR n > 1").withColumnRenamed("doc_id", "its_id"), "copies")
    digest = F.sha2(exact_dedup.normalised(F.col("text").cast("string")), 256)
    match = lambda marks: F.col("doc_id").cast("long").eqNullSafe(marks["its_id"]) & (digest == marks["text_sha256"])
    marked, rest = split_by_ids(docs, marks)
    left = rest.union(marked.join(marks, match(marks), "left_anti"))
    again = marks.where("stays")
    if again.isEmpty():
        return left
    #: Rows repeated whole: one of each stays.
    repeated = marked.join(again, match(again)).dropDuplicates(["its_id", "text_sha256"]).select(*docs.columns)
    return left.union(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id``, NULL last, of each group that SimHash fingerprints link."""
    rows = number_rows(docs)
    found = simhash.near_duplicates(rows.select("doc_id", "row.text"), shingle=3, max_bits=2).select("doc_id", "component_id")
    own_id = F.col("row.doc_id").cast("long")
    order = F.struct(own_id.isNull().alias("unnamed"), own_id.alias("own_id"), "doc_id")
    members = stage(found.join(rows.select("doc_id", order.alias("order")), "doc_id"), "groups")
    first = members.groupBy("component_id").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = stage(members.join(first, "component_id").where("doc_id <> first.doc_id").select(F.col("doc_id").alias("its_id")), "copies")
    marked, rest = split_by_ids(rows, gone)
    return rest.union(marked.join(gone, marked["doc_id"] == gone["its_id"], "left_anti")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources' words by weight, half as many again as there are; a text taken twice gives two rows."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of tokenized text its place in a sequence of at most 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; every stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
