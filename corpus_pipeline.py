"""Turn raw documents into training sequences.

Five stages, each over all that the one before kept: drop unwanted documents,
keep one of each group of near copies, replace personal data, mix the sources,
pack the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.packing import pack_sequences
from souk.llm.pseudonyms import with_pseudonyms
from souk.llm.quality import judged_documents
from souk.llm.similar_texts import similar_text_groups
from souk.llm.source_mixing import mixed
from souk.llm.tables import discard, read, saved, saved_tables
from souk.llm.tokens import default_vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_unwanted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely low in quality or toxic than not."""
    return judged_documents(spark, docs, data_dir).where("unwanted < 0.5").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, the one with the smallest id.

    Repeated rows are copies too, and rows without an id are kept only where
    no copy has one. Rows without words have no copies and stay.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "near-copies")
    groups = similar_text_groups(rows, "_row").select(F.col("id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return with_pseudonyms(docs, spark.conf.get("spark.souk.pseudonymKey", "trial"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share, in order of training."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all tokens out in training sequences."""
    return pack_sequences(docs, default_vocabulary()).withColumnsRenamed({"id": "doc_id", "tokens": "doc_tokens"})


STAGES: list[tuple[str, Stage]] = [
    ("drop_unwanted", drop_unwanted),
    ("drop_near_copies", drop_near_copies),
    ("replace_personal_data", replace_personal_data),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is saved and read again by the next.

    What a stage saved on its way, and the result before it, go once its own result is written.
    """
    docs = read(spark, data_dir, "documents")
    earlier = saved_tables()
    for name, stage in STAGES:
        done = saved(stage(spark, docs, data_dir), f"corpus-{name}")
        discard(*(saved_tables() - earlier - {done}))
        docs = done
    return docs
