"""Judge texts by what they say and where they come from.

A linear classifier over a text's words and style gives the evidence of the
document itself. Its mean over a site, and over each path of a site, tells how
much unwanted text to expect there. Sites are shrunk towards the share of the
whole collection and paths towards their site, the more the fewer texts they
have; how much is estimated from the spread between sites (empirical Bayes).
Evidence and expectation are added as log odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tables import read, saved
from souk.llm.words import mix, read_words, slices
from souk.session import ship_package

# Labelled texts the classifier is fitted on, at most: a sample drawn by a hash
# of the id. Everything else covers all texts.
TRAINING_ROWS = 20_000
FEATURE_BITS = 18
MODEL_FEATURES = 4_000
STEPS = 300

# Standard deviations by which a feature must lean to wanted or unwanted texts;
# with this many features, chance alone gives a few of 4.5 and none of 6.
SIGNIFICANT = 5.0

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = _LETTER[128:] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _style(name: int, level: np.ndarray) -> np.ndarray:
    """A feature for each document that stands for one level of a measure of style."""
    return mix((np.uint64(name) << np.uint64(32)) + level.astype(np.uint64))


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed features of each text: its lower-case words and levels of its style."""
    batch = pa.record_batch([texts], ["text"])
    return [own for part in slices(iter([batch]), "text") for own in _slice_features(part.column(0))]


def _slice_features(texts: pa.Array) -> list[np.ndarray]:
    words = read_words(texts, lower=True)
    counts = np.diff(words.bounds)
    marks = words.data
    spans = np.r_[words.starts[np.minimum(words.bounds[:-1], max(len(words.starts) - 1, 0))], len(marks)] \
        if len(words.starts) else np.zeros(len(counts) + 1, np.int64)

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        some, every = (np.r_[0, np.cumsum(t[marks])] for t in (table, of))
        return 20 * (some[spans[1:]] - some[spans[:-1]]) // np.maximum(every[spans[1:]] - every[spans[:-1]], 1)

    styles = np.stack([_style(1, share(_UPPER, _LETTER)), _style(2, share(~(_LETTER | _BLANK), ~_BLANK))])
    found = []
    for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        own = np.unique(words.hashes[start:end])
        variety = np.array([20 * len(own) // max(counts[i], 1) + 32 * int(np.log2(counts[i] + 1))])
        found.append(np.unique(np.r_[own, styles[:, i], _style(3, variety)] >> np.uint64(64 - FEATURE_BITS)))
    return found


@dataclass
class Classifier:
    """Log odds that a text is unwanted: a constant and a weight for each feature."""

    constant: float
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return np.array([self.constant + self.weights[own.astype(np.int64)].sum() for own in features(texts)], float)


def fit(rows: list[np.ndarray], unwanted: np.ndarray) -> Classifier:
    """Logistic regression on the features that tell wanted from unwanted texts best."""
    weights = np.zeros(1 << FEATURE_BITS)
    total, bad = len(unwanted), int(unwanted.sum())
    constant = float(np.log((bad + 1) / (total - bad + 1)))
    if not 0 < bad < total:
        return Classifier(constant, weights)
    columns = np.concatenate(rows).astype(np.int64)
    places = np.repeat(np.arange(total), [len(r) for r in rows])
    seen = np.bincount(columns, minlength=len(weights))
    seen_bad = np.bincount(columns, unwanted[places], minlength=len(weights))
    expected = seen * bad / total
    score = np.abs(seen_bad - expected) / np.sqrt(expected * (1 - seen / (total + 1)) + 1)
    chosen = np.argsort(-score, kind="stable")[:MODEL_FEATURES]
    chosen = chosen[score[chosen] >= SIGNIFICANT]
    index = np.full(len(weights), -1)
    index[chosen] = np.arange(len(chosen))
    used = index[columns] >= 0
    columns, places = index[columns[used]], places[used]
    own, speed, pace = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    own[-1] = constant
    for step in range(1, STEPS + 1):
        odds = own[-1] + np.bincount(places, own[columns], minlength=total)
        wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - unwanted
        slope = np.r_[np.bincount(columns, wrong[places], minlength=len(chosen)) / total + 1e-5 * own[:-1], wrong.mean()]
        speed, pace = 0.9 * speed + 0.1 * slope, 0.99 * pace + 0.01 * slope**2
        own -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(pace / (1 - 0.99**step)) + 1e-8)
    weights[chosen] = own[:-1]
    return Classifier(float(own[-1]), weights)


def train(texts: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Classifier:
    """Fit the classifier on at most ``most`` labelled texts.

    texts: id and text; labels: id and unwanted (true or false). Only hashed
    features reach the driver.
    """
    sample = labels.where("id is not null and unwanted is not null").orderBy(F.xxhash64("id"), "id").limit(most)

    def read_features(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("unwanted"), pa.array(
                [x.astype("<u4").tobytes() for x in features(batch.column("text"))], pa.binary())], ["unwanted", "features"])

    ship_package(texts.sparkSession)
    rows = texts.join(F.broadcast(sample), "id").select("unwanted", "text") \
        .mapInArrow(read_features, "unwanted boolean, features binary").toArrow()
    return fit([np.frombuffer(x.as_buffer(), "<u4") for x in rows["features"]],
               np.array(rows["unwanted"].to_pylist(), float))


def _log_odds(share: Column) -> Column:
    inner = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), share))
    return F.log(inner / (1 - inner))


def _strength(groups: DataFrame, share: float) -> float:
    """How many texts the common share weighs against a group's own, from the spread of the groups."""
    noise = share * (1 - share)
    row = groups.agg(F.sum(F.col("texts") * (F.col("unwanted") / F.col("texts") - share) ** 2).alias("spread"),
                     F.count("*").alias("groups"), F.sum("texts").alias("texts")).first()
    between = max((row.spread - noise * row.groups) / row.texts, noise / 10_000) if row.texts else 1.0
    return max(noise / between - 1, 1.0)


def judged(docs: DataFrame, classifier: Classifier, text_column: str = "text", site_column: str = "source",
           path_column: str = "lang") -> DataFrame:
    """Add evidence (of the text), expected (share of unwanted texts at its path) and unwanted (probability).

    docs: any table with a text, a site and a path within it; all columns are
    kept and must not have the three new names. Null and empty texts are
    judged by their style and place; null sites and paths are places of their own. Repeated
    rows count and are judged alike. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(texts))

    own = evidence(F.col(text_column))
    place = {"_site": F.col(site_column), "_path": F.col(path_column)}
    paths = saved(docs.select(own.alias("evidence"), *(c.cast("string").alias(n) for n, c in place.items()))
                  .groupBy("_site", "_path").agg(F.count("*").alias("texts"),
                                                 F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("unwanted")), "quality")
    sites = paths.groupBy("_site").agg(F.sum("texts").alias("texts"), F.sum("unwanted").alias("unwanted"))
    row = sites.agg(F.sum("unwanted"), F.sum("texts")).first()
    common = row[0] / row[1] if row[1] else 0.5
    weight = _strength(sites, common)
    sites = sites.select(F.col("_site").alias("_own_site"), (
        (F.col("unwanted") + weight * common) / (F.col("texts") + weight)).alias("site_share"))
    expected = paths.join(sites, F.col("_site").eqNullSafe(F.col("_own_site"))).select(
        F.col("_site").alias("_own_site"), F.col("_path").alias("_own_path"),
        ((F.col("unwanted") + weight * F.col("site_share")) / (F.col("texts") + weight)).alias("expected"))
    return docs.join(expected, place["_site"].cast("string").eqNullSafe(F.col("_own_site"))
                     & place["_path"].cast("string").eqNullSafe(F.col("_own_path"))) \
        .drop("_own_site", "_own_path").withColumn("evidence", own) \
        .withColumn("unwanted", 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("expected"))
                                                 - _log_odds(F.lit(common))))))


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; low quality and toxic ones are unwanted."""
    return read(spark, data_dir, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))


def judged_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, each as a struct ``document`` of all its columns, judged by a classifier fitted on the labelled ones."""
    texts = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return judged(docs.select(F.struct("*").alias("document"), "text", "source", "lang"), train(texts, document_labels(spark, data_dir)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that it is unwanted and whether it is kept."""
    return judged_documents(spark, read(spark, data_dir, "documents"), data_dir) \
        .select("document.doc_id", "evidence", "expected", "unwanted", (F.col("unwanted") < 0.5).alias("kept"))
