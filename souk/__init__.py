"""souk: marketplace data jobs on Spark.

Product catalog ingest, moderation against a ban list, catalog search,
category/brand/query statistics, rule-based recommendations, topic
archives and alert-rule evaluation over metric samples, written as
DataFrame jobs that run the same on a laptop and on a large cluster.

Layout:
  functions/  column expressions (text, JSON, scoring, formatting)
  sources/    table readers and writers (catalog, bans, topic records, archives)
  operators/  DataFrame -> DataFrame building blocks (moderation, search, ...)
  plans/      end-to-end jobs that read a data folder and return a DataFrame
  streaming/  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
