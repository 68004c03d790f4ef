"""Alerting jobs over the metric samples and the alert rule table.

Rules are parameter sets: a metric (and optionally a second one), a job
pattern anchored on the ``job`` label, an optional label equality, a
comparison, a hold time and annotation templates. Evaluation uses a 15 s
tick grid and the latest sample within 300 s of each tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import alerts as AL
from souk.plans.common import tables, write_and_reload
from souk.session import run_folder

# Metric-name pattern and instant the monitoring summary uses by default.
DEFAULT_METRIC_PATTERN = ".*_bytes"
DEFAULT_SUMMARY_AT = "2026-03-10 12:00:00"
SUMMARY_NAMES = 5


# Rule fields are joined without a hint: the planner broadcasts the rules when
# their size statistics are under spark.sql.autoBroadcastJoinThreshold (and
# adaptive execution re-checks the measured size), else it shuffles both sides.
def _inputs(spark: SparkSession, data_dir: str):
    return tables(spark, data_dir, "metric_samples", "alert_rules")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample row each rule selects (repeated rows kept)."""
    samples, rules = _inputs(spark, data_dir)
    return AL.select_series(samples, rules).select("rule_id", "metric", "labels", "ts", "value")


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected sample of the threshold rules against its constant, healthy ones kept."""
    samples, rules = _inputs(spark, data_dir)
    thr = rules.where(F.col("kind") == "threshold")
    points = AL.dedup_ticks(AL.select_series(samples, thr), ["rule_id"])
    r = thr.select("rule_id", "op", "threshold")
    return points.join(r, "rule_id").select(
        "rule_id", AL.labels_of(F.col("lk")).alias("labels"), "ts", "value",
        F.coalesce(AL.compare(F.col("op"), F.col("value"), F.col("threshold")), F.lit(False))
         .alias("breached"))


def _paired(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    samples, rules = _inputs(spark, data_dir)
    rk = rules.where(F.col("kind") == kind)
    left = AL.dedup_ticks(AL.select_series(samples, rk), ["rule_id"])
    right = AL.dedup_ticks(AL.select_series(samples, rk, metric_col="other_metric"), ["rule_id"]) \
        .withColumnRenamed("value", "right_value")
    r = rk.select("rule_id", "op", "threshold")
    return left.join(right, ["rule_id", "lk", "ts"]).join(r, "rule_id")


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerator / divisor at equal labels and instant, tested against the rule's limit."""
    p = _paired(spark, data_dir, "ratio")
    ratio = F.when(F.col("right_value") != 0, F.col("value") / F.col("right_value"))
    return p.select("rule_id", AL.labels_of(F.col("lk")).alias("labels"), "ts", ratio.alias("ratio"),
                    F.coalesce(AL.compare(F.col("op"), ratio, F.col("threshold")), F.lit(False))
                     .alias("breached"))


def series_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left metric compared with the right one at equal labels and instant."""
    p = _paired(spark, data_dir, "compare")
    return p.select("rule_id", AL.labels_of(F.col("lk")).alias("labels"), "ts",
                    F.col("value").alias("left_value"), "right_value",
                    F.coalesce(AL.compare(F.col("op"), F.col("value"), F.col("right_value")),
                               F.lit(False)).alias("breached"))


def align_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sample of every series at each 15 s tick within 300 s."""
    (samples,) = tables(spark, data_dir, "metric_samples")
    points = AL.dedup_ticks(samples, ["metric"])
    aligned = AL.align(points, ["metric"])
    return aligned.select("metric", AL.labels_of(F.col("lk")).alias("labels"), "tick", "value",
                          "sample_ts")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second counter increase over each rate rule's range, at every sample time."""
    samples, rules = _inputs(spark, data_dir)
    rr = rules.where(F.col("kind") == "rate")
    points = AL.dedup_ticks(AL.select_series(samples, rr), ["rule_id"]) \
        .join(rr.select("rule_id", "range_seconds"), "rule_id")
    rates = AL.rate_at_samples(points, ["rule_id"], "range_seconds")
    return rates.select("rule_id", AL.labels_of(F.col("lk")).alias("labels"), "ts", "rate")


def _states(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    samples, rules = _inputs(spark, data_dir)
    return AL.states(AL.conditions(samples, rules), rules), rules


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and firing state of every rule and series at each true tick."""
    st, _ = _states(spark, data_dir)
    return st.select("rule_id", AL.labels_of(F.col("lk")).alias("labels"), "tick", "state",
                     "active_since", "value")


def annotate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing ticks with severity, service and filled summary and description."""
    st, rules = _states(spark, data_dir)
    r = rules.select("rule_id", "severity", "service", "summary", "description")
    firing = st.where(F.col("state") == "firing").join(r, "rule_id")
    return firing.select(
        "rule_id", AL.labels_of(F.col("lk")).alias("labels"), "tick", "severity", "service",
        AL.fill_template(F.col("summary"), F.col("lk"), F.col("value")).alias("summary"),
        AL.fill_template(F.col("description"), F.col("lk"), F.col("value")).alias("description"))


def fired_alerts(st: DataFrame, rules: DataFrame) -> DataFrame:
    r = rules.select("rule_id", "rule_name", "severity", "service", F.col("summary").alias("_tpl"))
    ep = AL.episodes(st).join(r, "rule_id")
    return ep.select(
        "rule_id", "rule_name", AL.labels_of(F.col("lk")).alias("labels"), "pending_since",
        "firing_since", "resolved_at", "severity", "service",
        AL.fill_template(F.col("_tpl"), F.col("lk"), F.col("value")).alias("summary"))


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert episode that fired, annotated, written as the alert table."""
    st, rules = _states(spark, data_dir)
    return write_and_reload(fired_alerts(st, rules), run_folder(spark, "evaluate_alerts"))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped notifications per rule name: first, changed and hourly repeats."""
    st, rules = _states(spark, data_dir)
    firing = st.where(F.col("state") == "firing").select("rule_id", "lk", "tick")
    return AL.notifications(firing, rules.select("rule_id", "rule_name"))


def monitoring_summary(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_METRIC_PATTERN,
                       at: str = DEFAULT_SUMMARY_AT) -> DataFrame:
    """First five metric names matching ``pattern`` and the alerts firing at ``at``."""
    samples, rules = _inputs(spark, data_dir)
    first_names = (samples.select("metric").distinct()
                   .where(F.col("metric").rlike(f"^(?:{pattern})$"))
                   .orderBy("metric").limit(SUMMARY_NAMES))
    names = sorted(r.metric for r in first_names.collect())
    at_ts = F.lit(at).cast("timestamp")
    tick = F.timestamp_seconds(F.floor(F.unix_seconds(at_ts) / AL.STEP_SECONDS) * AL.STEP_SECONDS)
    # Firing at a tick needs true ticks back to tick - hold, and each of those
    # depends on samples up to one window earlier: older samples cannot matter.
    reach = rules.agg(F.max("hold_seconds").alias("h"),
                      F.max(F.coalesce("range_seconds", F.lit(0))).alias("r")).first()
    back = int(reach["h"] or 0) + max(int(reach["r"] or 0), AL.LOOKBACK_SECONDS) + AL.STEP_SECONDS
    recent = samples.where((F.col("ts") <= tick)
                           & (F.col("ts") > tick - F.make_interval(secs=F.lit(back))))
    st = AL.states(AL.conditions(recent, rules), rules)
    active = st.where((F.col("tick") == tick) & (F.col("state") == "firing")).count()
    return spark.createDataFrame([(names, active)], "metric_names array<string>, active_alerts bigint")


_SELECT_SQL = """
SELECT r.rule_id, r.kind, r.op, r.threshold, r.other_metric, s.metric, s.labels, s.ts, s.value
FROM metric_samples s JOIN alert_rules r ON s.metric = r.{metric}
WHERE (r.job_pattern IS NULL OR coalesce(regexp_full_match(s.labels['job'], r.job_pattern), false))
  AND (r.label_key IS NULL OR coalesce(s.labels[r.label_key] = r.label_value, false))
"""

_OP_SQL = """coalesce(CASE op WHEN '==' THEN {a} = {b} WHEN '>' THEN {a} > {b}
                         WHEN '<' THEN {a} < {b} END, false)"""

# Reference SQL (DuckDB) of the sample selection and comparison jobs.
SELECT_SERIES_SQL = ("SELECT rule_id, metric, labels, ts, value FROM ("
                     + _SELECT_SQL.format(metric="metric") + ")")

THRESHOLD_BREACHES_SQL = """
WITH sel AS (""" + _SELECT_SQL.format(metric="metric") + """),
pts AS (SELECT rule_id, op, threshold, labels, ts, max(value) AS value
        FROM sel WHERE kind = 'threshold' GROUP BY ALL)
SELECT rule_id, labels, ts, value, """ + _OP_SQL.format(a="value", b="threshold") + """ AS breached
FROM pts
"""

_PAIRED_SQL = """
WITH l AS (SELECT rule_id, op, threshold, labels, ts, max(value) AS value
           FROM (""" + _SELECT_SQL.format(metric="metric") + """) WHERE kind = '{kind}' GROUP BY ALL),
r AS (SELECT rule_id, labels, ts, max(value) AS right_value
      FROM (""" + _SELECT_SQL.format(metric="other_metric") + """) WHERE kind = '{kind}' GROUP BY ALL),
p AS (SELECT l.*, r.right_value FROM l JOIN r
      ON l.rule_id = r.rule_id AND l.labels = r.labels AND l.ts = r.ts)
"""

SERIES_RATIO_SQL = _PAIRED_SQL.replace("{kind}", "ratio") + """
SELECT rule_id, labels, ts, CASE WHEN right_value <> 0 THEN value / right_value END AS ratio,
       """ + _OP_SQL.format(a="CASE WHEN right_value <> 0 THEN value / right_value END", b="threshold") + """
         AS breached
FROM p
"""

SERIES_COMPARE_SQL = _PAIRED_SQL.replace("{kind}", "compare") + """
SELECT rule_id, labels, ts, value AS left_value, right_value,
       """ + _OP_SQL.format(a="value", b="right_value") + """ AS breached
FROM p
"""

ALIGN_SAMPLES_SQL = """
WITH pts AS (SELECT metric, labels, epoch_us(ts) AS us, max(value) AS value
             FROM metric_samples GROUP BY ALL),
fan AS (SELECT metric, labels, us, value,
               unnest(generate_series(((us + 14999999) // 15000000) * 15000000,
                                      us + 299999999, 15000000)) AS tick
        FROM pts),
best AS (SELECT *, row_number() OVER (PARTITION BY metric, labels, tick
                                      ORDER BY us DESC, value DESC) AS rn
         FROM fan)
SELECT metric, labels, make_timestamp(tick) AS tick, value, make_timestamp(us) AS sample_ts
FROM best WHERE rn = 1
"""

# Counter rate at every sample time by a direct scan of each window: a sample
# adds its increase over its predecessor only when that predecessor is in the
# window too, so the window's first sample adds nothing.
COUNTER_RATE_SQL = """
WITH pts AS (SELECT s.rule_id, s.labels, s.ts, max(s.value) AS v, any_value(r.range_seconds) AS rng
             FROM (""" + _SELECT_SQL.format(metric="metric") + """) s
             JOIN alert_rules r ON s.rule_id = r.rule_id
             WHERE s.kind = 'rate' GROUP BY s.rule_id, s.labels, s.ts),
inc AS (SELECT *, lag(ts) OVER w AS prev_ts,
               CASE WHEN v >= lag(v) OVER w THEN v - lag(v) OVER w ELSE v END AS inc
        FROM pts WINDOW w AS (PARTITION BY rule_id, labels ORDER BY ts))
SELECT a.rule_id, a.labels, a.ts,
       CASE WHEN count(*) >= 2 THEN
            sum(CASE WHEN b.prev_ts > a.ts - to_seconds(a.rng) THEN b.inc END)
            / (epoch(a.ts) - epoch(min(b.ts))) END AS rate
FROM inc a JOIN inc b ON a.rule_id = b.rule_id AND a.labels = b.labels
                     AND b.ts > a.ts - to_seconds(a.rng) AND b.ts <= a.ts
GROUP BY a.rule_id, a.labels, a.ts
"""
