"""Ranked word search: the most relevant entries for many queries at once.

An inverted index holds, for every word and entry, what the word adds to the
entry's relevance (BM25). A query need not look at all entries of its common
words: the tenth best entry of any one of its words already sets a score to
beat, and entries that hold only words too weak to reach it together are never
fetched. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# BM25 with k1 = 1.2 and b = 0.75.
TF_SCALE, TF_BASE, TF_LENGTH = 2.2, 0.3, 0.9

# Scores are compared after rounding; bounds keep this much clear of each other.
DECIMALS = 6
MARGIN = 2e-6


def words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def word_index(entries: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(word, position, weight): what each word adds to the relevance of each entry that holds it.

    entries: position and words, the latter an array with repeats. The number
    of entries and their mean length are those of the whole table. wanted:
    keep only the postings of these words.
    """
    entries = entries.select("position", "words", F.size("words").alias("length"))
    total = entries.agg(F.count(F.lit(1)).alias("entries"), F.avg("length").alias("mean"))
    counts = entries.select("position", "length", F.explode("words").alias("word"))
    if wanted is not None:
        counts = counts.join(wanted, "word", "left_semi")
    counts = counts.groupBy("word", "position", "length").agg(F.count(F.lit(1)).alias("f"))
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.col("entries") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    share = F.col("f") * TF_SCALE / (F.col("f") + TF_BASE + TF_LENGTH * F.col("length") / F.col("mean"))
    # The totals are one row.
    return counts.join(held, "word").join(F.broadcast(total)).select("word", "position", (rarity * share).alias("weight"))


def best_entries(index: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(query, position, relevance, rank): the ``top`` most relevant entries of every query.

    queries: (query, word), each pair once. Equal relevance, after rounding,
    goes by position.
    """
    strongest = Window.partitionBy("word").orderBy(F.desc("weight"))
    heads = index.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= top)
    # Per word, its largest weight, and the one that ``top`` entries reach with this word alone.
    bounds = heads.groupBy("word").agg(F.max("weight").alias("most"), F.max(F.when(F.col("place") == top, F.col("weight"))).alias("reached"))
    weakest = Window.partitionBy("query").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = queries.join(bounds, "word") \
        .withColumn("to_beat", F.coalesce(F.max("reached").over(Window.partitionBy("query")), F.lit(0.0))) \
        .select("query", "word", (F.sum("most").over(weakest) >= F.col("to_beat") - MARGIN).alias("strong"))
    found = terms.where("strong").join(index, "word").groupBy("query", "position").agg(F.sum("weight").alias("relevance"))
    more = found.select("query", "position").join(terms.where("not strong"), "query").join(index, ["word", "position"]) \
        .select("query", "position", F.col("weight").alias("relevance"))
    scored = found.union(more).groupBy("query", "position").agg(F.round(F.sum("relevance"), DECIMALS).alias("relevance"))
    order = Window.partitionBy("query").orderBy(F.desc("relevance"), "position")
    return scored.where("relevance > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
