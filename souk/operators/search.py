"""Catalog search: literal substring match over a product's combined text.

One query is a plain filter. Many queries at once use a character n-gram
index instead of comparing every query with every product: each query is
joined only to the products holding its rarest n-gram, and those
candidates are verified with the literal containment test. The index
keeps only grams that some query holds and is built once per call. Results
are exact; work follows the candidate count, not queries x products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from souk.functions.text import contains_literal, searchable_text
from souk.operators.joins import BROADCAST_ROW_LIMIT, spread
from souk.session import checkpoint_root

# Longest n-gram indexed; shorter queries are looked up by their whole text.
GRAM = 3


def with_text(catalog: DataFrame) -> DataFrame:
    """Add ``text``: the lowercased searchable text of each entry."""
    return catalog.withColumn("text", searchable_text(
        F.col("name"), F.col("description"), F.col("tags"), F.col("brand"), F.col("category")))


def search(texts: DataFrame, query: str) -> DataFrame:
    """Entries whose text contains ``lower(query)`` literally; '' matches all."""
    return texts.where(contains_literal(F.col("text"), F.lit(query)))


def _overlapping(text: F.Column, n: int) -> F.Column:
    """Every substring of length n, in one linear regex pass (zero-width lookahead)."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))


def _grams(text_col: str, max_len: int) -> F.Column:
    """Distinct substrings of length 1..max_len of a text."""
    t = F.col(text_col)
    return F.array_distinct(F.concat(*[_overlapping(t, n) for n in range(1, max_len + 1)]))


def gram_index(texts: DataFrame) -> DataFrame:
    """(gram, position) for every distinct n-gram of every entry's text."""
    return spread(texts).select("position", F.explode(_grams("text", GRAM)).alias("gram"))


def _query_grams(queries: DataFrame) -> DataFrame:
    """The grams a lowered query ``q`` must contain: its 3-grams, or itself when shorter."""
    q = F.col("q")
    grams = F.when(F.length(q) < GRAM, F.array(q)).otherwise(
        F.array_distinct(_overlapping(q, GRAM)))
    return queries.where(F.length(q) > 0).select("q", F.explode(grams).alias("gram"))


def query_matches(texts: DataFrame, queries: DataFrame) -> DataFrame:
    """All (q, position) with ``q`` (already lowercased) contained in the entry's text.

    ``texts`` has position and text; ``queries`` has distinct ``q``.
    """
    # At most one rarest gram per query: the query count bounds that side.
    few_queries = queries.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    qgrams = _query_grams(queries)
    wanted = qgrams.select("gram").distinct()
    few_grams = wanted.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    # Only grams some query holds can pick candidates. The filtered index is
    # checkpointed so the texts are exploded once for both its uses below.
    checkpoint_root(texts.sparkSession)
    index = gram_index(texts).join(F.broadcast(wanted) if few_grams else wanted, "gram", "left_semi") \
        .checkpoint()
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    qgrams = qgrams.join(freq, "gram", "left")
    # A gram absent from every text means the query cannot match anything.
    rarest = (qgrams.groupBy("q")
              .agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram"),
                   F.min(F.coalesce("df", F.lit(0))).alias("df"))
              .where(F.col("df") > 0).select("q", "gram"))
    candidates = index.join(F.broadcast(rarest) if few_queries else rarest, "gram")
    candidates = candidates.select("q", "position")
    verified = (candidates.join(texts.select("position", "text"), "position")
                .where(F.contains(F.col("text"), F.col("q"))).select("q", "position"))
    # The empty query matches every entry; add those pairs only when it was asked.
    if queries.where(F.length("q") == 0).limit(1).count() == 0:
        return verified
    return verified.unionByName(texts.select(F.lit("").alias("q"), "position"))


def first_hits(matches: DataFrame, n: int) -> DataFrame:
    """First ``n`` matches of each query by position, ranked from 1.

    The rank filter lets Spark keep only n rows per query in each task
    before the shuffle, so a query matching everything stays cheap.
    """
    w = Window.partitionBy("q").orderBy("position")
    return matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
