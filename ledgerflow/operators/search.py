"""Merchant name search by substring or trigram similarity.

Trigram sets follow the usual text-search definition: lower-case the text, split it into
words at every non-alphanumeric character, pad each word with two spaces in front and one
behind, and take every run of three consecutive characters. Similarity is the Jaccard
ratio of two such sets. Everything is a built-in array expression evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[^\p{L}\p{N}]+"


def trigrams(text: Column) -> Column:
    """The distinct trigrams of ``text`` as an array of strings."""
    words = F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3))
    )
    return F.array_distinct(F.flatten(grams))


def similarity(a: Column, b: Column) -> Column:
    """|A and B| / |A or B| of the trigram sets; 0 when both are empty."""
    ta, tb = trigrams(a), trigrams(b)
    union = F.size(F.array_union(ta, tb))
    return F.when(union > 0, F.size(F.array_intersect(ta, tb)) / union).otherwise(F.lit(0.0))


def search_merchants(merchants: DataFrame, text: str, min_similarity: float | None = None) -> DataFrame:
    """Distinct (merchant_id, merchant_name) pairs matching ``text``.

    Without ``min_similarity``: a case-insensitive substring match, similarity NULL. With it:
    pairs whose trigram similarity to ``text`` is at least ``min_similarity``.
    """
    pairs = merchants.select("merchant_id", "merchant_name").distinct()
    if min_similarity is None:
        hit = F.lower(F.col("merchant_name")).contains(F.lower(F.lit(text)))
        return pairs.filter(hit).withColumn("similarity", F.lit(None).cast("double"))
    scored = pairs.withColumn("similarity", similarity(F.col("merchant_name"), F.lit(text)).cast("double"))
    return scored.filter(F.col("similarity") >= min_similarity)
