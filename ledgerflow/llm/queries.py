"""One runnable job for each corpus operator over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    divergence, exact_dedup, language, language_model, line_dedup, mixing, packing, quality, simhash, toxicity, weak_supervision,
)
from ledgerflow.llm.text import fold, stage


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(documents(spark, folder))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, one half of the documents arriving as a batch on top of the other half."""
    docs = documents(spark, folder)
    return exact_dedup.exact_duplicates(docs.where(fold("doc_id", 2) == 0), docs.where(fold("doc_id", 2) == 1))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(documents(spark, folder), tokenizer)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language and its share, learned from two thirds of the labelled documents."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 3) == 1
    langs, model = language.learn_languages(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), langs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of toxicity, fitted on three quarters of the labels."""
    held_out = fold("doc_id", 4) == 2
    docs = documents(spark, folder)
    labelled = toxicity.labelled_ids(spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    features = stage(toxicity.add_toxicity_features(docs, toxicity.learn_terms(docs, labelled)), "toxicity")
    score = toxicity.toxicity_score(toxicity.fit_toxicity(features, labelled))
    return features.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, fitted on three quarters of the labels."""
    held_out = fold("doc_id", 4) == 2
    statistics = stage(quality.add_statistics(documents(spark, folder)), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    score = quality.quality_score(*quality.fit_rules(statistics, labels))
    return statistics.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a neural model and under token counts, learned from six sevenths of the documents."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 7) == 2
    counts = language_model.count_tokens(docs.where(~held_out))
    scores = language_model.score_texts(docs, counts, language_model.fit_model(docs.where(~held_out), counts))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(counts.tokens).alias("train_tokens"), "base_score", "score")


def texts_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are probably good, by rules that vote, with the statistics behind the votes."""
    found = weak_supervision.judge_texts(documents(spark, folder))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def sources_compared(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of words is from its language's other sources, and the terms it prefers."""
    return divergence.source_divergence(documents(spark, folder))
