"""Search jobs: single queries over the catalog and the logged search stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from souk.functions.json import to_json_keep_nulls
from souk.operators import records as R
from souk.operators import relevance as RL
from souk.operators import search as S
from souk.operators.joins import BROADCAST_ROW_LIMIT
from souk.plans.common import (APPROVED_CATALOG_SQL, BAN_KEYS_SQL, records_sql, tables,
                                write_and_reload)
from souk.plans.moderation import approved_catalog
from souk.plans.stats import search_events
from souk.session import run_folder
from souk.sources import topics
from souk.sources.tables import table_path

# The query and result count the search command uses when none is given.
DEFAULT_QUERY = "чайник"
DEFAULT_LIMIT = 10
# Sketches of 2 ** 11 counters are off by about 2 %.
USER_SKETCH_BITS = 11
SEARCH_EVENT_TYPE = "product_search"


def search_products(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Raw catalog entries whose searchable text contains ``q`` (any case) literally."""
    (catalog,) = tables(spark, data_dir, "catalog")
    return S.search(S.with_text(catalog), q).select("position", "product_id", "name")


def first_matches(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY,
                  n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` hits of ``q`` in catalog order, ranked from 1."""
    (catalog,) = tables(spark, data_dir, "catalog")
    hits = S.search(S.with_text(catalog), q).select("position", "product_id", "name")
    top = hits.orderBy("position").limit(n)
    return top.select(F.row_number().over(Window.orderBy("position")).cast("int").alias("rank"),
                      "position", "product_id", "name")


def _approved_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, bans = tables(spark, data_dir, "catalog", "bans")
    return S.with_text(approved_catalog(catalog, bans)).select("position", "product_id", "text")


def answer_searches(spark: SparkSession, data_dir: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    """Every logged search with its first ``n`` hits on the approved catalog.

    Hits are computed once per distinct lowered query, then joined back to
    the searches; equal queries therefore get equal hits.
    """
    (records,) = tables(spark, data_dir, "search_messages")
    searches = search_events(records).select("partition", "offset", "query",
                                             F.lower("query").alias("q"))
    texts = _approved_texts(spark, data_dir)
    # The distinct queries are written once: the size checks below and the
    # match join read that small table instead of parsing the topic again.
    queries = write_and_reload(searches.select("q").distinct(),
                               run_folder(spark, "answer_searches") + "/queries")
    top = (S.first_hits(S.query_matches(texts, queries), n)
           .join(texts.select("position", "product_id"), "position"))
    # ``top`` holds at most n rows per distinct query: bounded by the query count.
    few = queries.limit(BROADCAST_ROW_LIMIT // n + 1).count() <= BROADCAST_ROW_LIMIT // n
    answered = searches.join(F.broadcast(top) if few else top, "q")
    return answered.select("partition", "offset", "query", F.col("rank").cast("int"),
                           "position", "product_id")


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct query: searches, distinct users and approved catalog hits."""
    (records,) = tables(spark, data_dir, "search_messages")
    searches = search_events(records)
    per_query = searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    # Per-query figures are written once: the matcher's size checks and the
    # final join read them instead of parsing the search topic again.
    per_query = write_and_reload(per_query.withColumn("q", F.lower("query")),
                                 run_folder(spark, "search_hit_counts") + "/per_query")
    texts = _approved_texts(spark, data_dir)
    hits = (S.query_matches(texts, per_query.select("q").distinct())
            .groupBy("q").agg(F.count(F.lit(1)).alias("hits")))
    return (per_query.join(hits, "q", "left")
            .select("query", "searches", "users",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each approved entry is found: searches, distinct queries and users.

    Figures are gathered per distinct query first and then added up over the
    queries that find an entry. Users are kept as sketches, whose unions count
    a user of several queries once, so the number of searches does not matter.
    """
    records, catalog, bans = tables(spark, data_dir, "search_messages", "catalog", "bans")
    folder = run_folder(spark, "product_popularity")
    per_query = write_and_reload(search_events(records).groupBy(F.lower("query").alias("q")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("query").alias("queries"),
        F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users")), folder + "/queries")
    texts = write_and_reload(S.with_text(approved_catalog(catalog, bans)).select("position", "product_id", "text"), folder + "/texts")
    found = S.query_matches(texts, per_query.select("q")).join(per_query, "q").groupBy("position").agg(
        F.sum("searches").alias("searches"), F.sum("queries").alias("queries"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    return texts.join(found, "position", "left").select(
        "position", "product_id", *(F.coalesce(name, F.lit(0)).cast(kind).alias(name)
                                    for name, kind in (("searches", "long"), ("queries", "long"), ("users", "double"))))


def rank_searches(spark: SparkSession, data_dir: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``n`` most relevant approved entries for every distinct logged query, by their words.

    Queries with the same words are searched once.
    """
    records, catalog, bans = tables(spark, data_dir, "search_messages", "catalog", "bans")
    folder = run_folder(spark, "rank_searches")
    asked = write_and_reload(search_events(records).select("query").distinct()
                             .withColumn("words", F.array_sort(F.array_distinct(RL.words(F.col("query"))))), folder + "/queries")
    wanted = asked.select("words").distinct().select(F.col("words").alias("query"), F.explode("words").alias("word"))
    text = F.concat_ws(" ", "name", "description", F.array_join("tags", " "), "brand", "category")
    entries = approved_catalog(catalog, bans).select("position", "product_id", RL.words(text).alias("words"))
    index = write_and_reload(RL.word_index(entries, wanted.select("word").distinct()), folder + "/index")
    best = RL.best_entries(index, wanted, n).withColumnRenamed("query", "words")
    return asked.join(best, "words").join(catalog.select("position", "product_id"), "position") \
        .select("query", F.col("rank").cast("int"), "position", "product_id", "relevance")


def log_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical search events keyed by user, one per received search, written as a topic table."""
    (records,) = tables(spark, data_dir, "search_messages")
    d = R.decoded_records(records, R.search_columns()).where(F.col("kind") == "object")
    events = d.select(
        "partition", "offset", "timestamp", F.col("user_id").alias("key"), "user_id", "query",
        F.coalesce("filters", F.create_map().cast("map<string,string>")).alias("filters"),
        "timestamp_text", F.lit(SEARCH_EVENT_TYPE).alias("event_type"))
    value = to_json_keep_nulls(F.struct(
        "user_id", "query", "filters", F.col("timestamp_text").alias("timestamp"), "event_type"))
    folder = run_folder(spark, "log_searches")
    topics.write_topic(topics.topic_records(events, topics.SEARCHES, F.col("key"), value, F.col("partition"), F.col("offset"),
                                            F.col("timestamp")), table_path(folder, "search_messages"))
    (written,) = tables(spark, folder, "search_messages")
    event = F.from_json(F.col("value").cast("string"),
                        "user_id string, query string, filters map<string,string>, timestamp string, event_type string")
    return written.select("partition", "offset", F.col("key").cast("string").alias("key"), event.alias("event")) \
        .select("partition", "offset", "key", "event.user_id", "event.query", "event.filters",
                F.col("event.timestamp").alias("timestamp_text"), "event.event_type")


# Reference SQL (DuckDB): per distinct query, searches, users and approved hits,
# testing every query against every entry's text.
SEARCH_HIT_COUNTS_SQL = ("WITH " + records_sql("search_messages") + ", "
                         + BAN_KEYS_SQL + ", " + APPROVED_CATALOG_SQL + """,
searches AS (SELECT j->>'query' AS query, j->>'user_id' AS user_id
             FROM rec WHERE json_type(j) = 'OBJECT' AND j->>'query' IS NOT NULL),
texts AS (SELECT concat_ws(' ', lower(coalesce(name, '')), lower(coalesce(description, '')),
                           lower(coalesce(array_to_string(tags, ' '), '')),
                           lower(coalesce(brand, '')), lower(coalesce(category, ''))) AS text
          FROM approved),
q AS (SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users
      FROM searches GROUP BY query)
SELECT query, searches::BIGINT AS searches, users::BIGINT AS users,
       (SELECT count(*) FROM texts WHERE contains(text, lower(q.query)))::BIGINT AS hits
FROM q
""")

# Reference SQL (DuckDB): every search against every approved entry, first ten
# matches in position order.
ANSWER_SEARCHES_SQL = ("WITH " + records_sql("search_messages") + ", "
                       + BAN_KEYS_SQL + ", " + APPROVED_CATALOG_SQL + """,
searches AS (SELECT partition, "offset", j->>'query' AS query
             FROM rec WHERE json_type(j) = 'OBJECT' AND j->>'query' IS NOT NULL),
texts AS (SELECT position, product_id,
                 concat_ws(' ', lower(coalesce(name, '')), lower(coalesce(description, '')),
                           lower(coalesce(array_to_string(tags, ' '), '')),
                           lower(coalesce(brand, '')), lower(coalesce(category, ''))) AS text
          FROM approved),
hits AS (SELECT s.partition, s."offset", s.query, t.position, t.product_id,
                row_number() OVER (PARTITION BY s.partition, s."offset" ORDER BY t.position) AS rank
         FROM searches s JOIN texts t ON contains(t.text, lower(s.query)))
SELECT partition, "offset", query, rank::INT AS rank, position, product_id FROM hits WHERE rank <= 10
""")


_RAW_TEXTS_SQL = """
texts AS (SELECT position, product_id, name,
                 concat_ws(' ', lower(coalesce(name, '')), lower(coalesce(description, '')),
                           lower(coalesce(array_to_string(tags, ' '), '')),
                           lower(coalesce(brand, '')), lower(coalesce(category, ''))) AS text
          FROM catalog)
"""

# Reference SQL (DuckDB) of the single-query search jobs, for their default query.
SEARCH_PRODUCTS_SQL = ("WITH " + _RAW_TEXTS_SQL + "SELECT position, product_id, name FROM texts "
                       "WHERE contains(text, lower('" + DEFAULT_QUERY + "'))")
FIRST_MATCHES_SQL = ("WITH " + _RAW_TEXTS_SQL + """
SELECT row_number() OVER (ORDER BY position)::INT AS rank, position, product_id, name
FROM texts WHERE contains(text, lower('""" + DEFAULT_QUERY + """'))
ORDER BY position LIMIT """ + str(DEFAULT_LIMIT))
