"""Mix text sources to target weights along a training schedule.

Each source has a weight that may change while training goes on. Its schedule
is integrated to the share of all words that it is due; inverting the
integral turns the words a source has delivered so far into the moment of
training at which the next text is due. Sorting by that moment gives the order
of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.tables import read, saved

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3

# How far a source's weight leans over the course of training: from
# (1 - lean) to (1 + lean) times its average, for the sources in turn.
LEANS = (0.5, -0.5, 0.0)

# Parts into which each source's running sum is cut, so that a source with a
# third of all rows is still summed by many tasks.
PARTS = 4096

# Draws that decide together which texts of like length get a copy more.
DRAWS = 256

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _in_turn(values: tuple, rank: Column) -> Column:
    """The values in turn: the first for rank 0, then around again."""
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source is to give.

    sizes: one row per source with source and source_size. The sources share
    the sum of all sizes by weight; none gives more than ``most`` times its
    size, and what it cannot give is shared among the others by weight. The
    sources that hit the limit are those with the least room per weight. Taking
    them out one by one raises the level of the others up to the point where
    the next source has room for it, so the highest level is the right one.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) \
        .withColumn("weight", _in_turn(weights, F.col("rank")).cast("double")) \
        .withColumn("limit", F.col("source_size").cast("double") * most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return ranked.withColumn("level", level) \
        .withColumn("level", F.max("level").over(everything)) \
        .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight"))) \
        .select("source", "source_size", "rank", "target")


def moment(share: Column, lean: Column) -> Column:
    """When a source has given this share of its words.

    With a weight that grows from 1 - lean to 1 + lean, the share given by
    moment t is t + lean * (t * t - t); this is the inverse.
    """
    bend = F.sqrt((1 - lean) * (1 - lean) + 4 * lean * share)
    return F.when(lean == 0, share).otherwise((lean - 1 + bend) / (2 * lean))


def _texts_with_one_more(parts: DataFrame, targets: DataFrame) -> DataFrame:
    """Which texts a source's last, partial round takes: the length bands taken of each draw.

    As many draws as the round's share of the source come first, longest texts
    ahead, then the other draws, shortest ahead. So long and short texts are
    taken alike, and the round ends among short texts, close to its target.
    """
    groups = parts.groupBy("source", (F.col("part") % DRAWS).alias("turn"), "band") \
        .agg(F.sum("band_size").alias("group_size")) \
        .join(targets, F.col("source").eqNullSafe(F.col("own")))
    first = F.col("turn") * F.col("source_size") < F.col("wanted") * DRAWS
    order = Window.partitionBy("source").orderBy(first.desc(), F.when(first, -F.col("band")).otherwise(F.col("band")), "turn") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return groups.withColumn("reached", F.sum("group_size").over(order) - F.col("group_size") / 2) \
        .where("reached < wanted").groupBy(F.col("source").alias("chosen_source"), F.col("turn").alias("chosen_draw")) \
        .agg(F.collect_list("band").alias("bands"))


def schedule(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, kept: tuple[str, ...] = ()) -> DataFrame:
    """How often and when each text is used in training.

    docs: any table with an id, a text and a source; of its other columns only
    those in ``kept`` are returned, last. Returns one row per text: id, source, size (its words, 0 for a null text),
    source_size, target (words its source is to give), copies, taken (copies
    times size) and moments, the point of training between 0 and 1 at which
    each copy is due. A null source is a source of its own and comes last.
    Texts are drawn by a hash of their id, or of the text where the id is null, so runs agree; the source's last
    round over its texts stops among short ones, close to the target. Repeated
    rows are taken alike; empty texts take no words. An empty table gives an
    empty result.
    """
    key = F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.xxhash64(id_column))
    rows = saved(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                             word_count(text_column).alias("size"), key.alias("draw"),
                             F.pmod(key, F.lit(PARTS)).alias("part"), *kept), "source-mixing") \
        .withColumn("band", F.floor(F.log2(F.col("size") + 1)))
    parts = rows.groupBy("source", "part", "band").agg(F.sum("size").alias("band_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, most) \
        .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))) \
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")) \
        .withColumnRenamed("source", "own")
    chosen = _texts_with_one_more(parts, targets)
    earlier = Window.partitionBy("own").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.groupBy(F.col("source").alias("own"), "part").agg(F.sum("band_size").alias("part_size")) \
        .select("own", F.col("part").alias("own_part"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before_part"))
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.own").eqNullSafe(F.col("t.own"))).drop(F.col("t.own")) \
        .join(chosen, F.col("p.own").eqNullSafe(F.col("chosen_source"))
              & (F.col("own_part") % DRAWS == F.col("chosen_draw")), "left").drop("chosen_source", "chosen_draw")
    within = Window.partitionBy("source", "part").orderBy("draw", "id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("within", F.sum("size").over(within)) \
        .join(parts, F.col("source").eqNullSafe(F.col("own")) & (F.col("part") == F.col("own_part")))
    middle = F.col("before_part") + F.col("within") - F.col("size") / 2
    more = F.coalesce(F.array_contains("bands", F.col("band")), F.lit(False))
    # The last, partial round is spread over its own stretch of the schedule.
    due = F.col("whole") * F.col("source_size") + F.col("middle") * F.col("wanted") / F.greatest("source_size", F.lit(1))
    return placed.withColumn("middle", middle) \
        .withColumn("copies", F.when(F.col("source_size") == 0, 1).otherwise(F.col("whole") + more.cast("int")).cast("int")) \
        .withColumn("taken", F.col("copies") * F.col("size")) \
        .withColumn("moments", F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(most)), lambda i: i < F.col("copies")),
            lambda i: moment(F.least(F.lit(1.0), F.when(i < F.col("whole"), i * F.col("source_size") + F.col("middle"))
                                     .otherwise(due) / F.greatest("target", F.lit(1.0))),
                             _in_turn(LEANS, F.col("rank"))))) \
        .select("id", "source", "size", "source_size", "target", "copies", "taken", "moments", *kept)


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The texts in order of training, each as often as the mix takes it.

    Has the columns of docs. Rows are told apart by a number of their own, so
    rows without an id take part and repeated ones are each taken as often as
    the mix says.
    """
    names = docs.columns
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "source-mixing")
    drawn = schedule(rows, id_column, text_column, source_column, weights, most, kept=("_row",)) \
        .select("_row", F.col("id").alias("_drawn"), F.explode("moments").alias("_moment"))
    return rows.join(drawn, "_row") \
        .repartitionByRange("_moment", "_drawn").sortWithinPartitions("_moment", "_drawn").select(*names)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, in order of first use."""
    return schedule(read(spark, data_dir, "documents")) \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies",
                F.get("moments", F.lit(0)).alias("first_used")) \
        .orderBy(F.col("first_used").asc_nulls_last(), "doc_id")
