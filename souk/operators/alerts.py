"""Alert rules over metric samples: selection, conditions, ticks, runs and notices.

A series is a metric with its whole label map. Maps cannot be grouping or
join keys, so series are keyed by their sorted label entries (``lk``).
Evaluation runs on a fixed tick grid (epoch multiples of the step); a
series' value at tick t is its latest sample in (t - lookback, t].

Neither aligning nor finding runs uses a window over a whole series: each sample is
fanned out to the (at most lookback/step) ticks it can serve and the latest
one per (series, tick) is kept by a partial aggregation, so a long or hot
series never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from souk.functions.fmt import plain_decimal
from souk.operators.joins import bounded_broadcast

STEP_SECONDS = 15
LOOKBACK_SECONDS = 300
_US = 1_000_000

# Notification routing: first notice after the group wait, changes noticed on
# the group interval, unchanged groups repeated every repeat interval.
GROUP_WAIT_SECONDS = 10
GROUP_INTERVAL_SECONDS = 10
REPEAT_INTERVAL_SECONDS = 3600


def label_key(labels: Column) -> Column:
    return F.array_sort(F.map_entries(labels))


def labels_of(lk: Column) -> Column:
    return F.map_from_entries(lk)


def compare(op: Column, left: Column, right: Column) -> Column:
    return (F.when(op == "==", left == right).when(op == ">", left > right)
             .when(op == "<", left < right))


def _rule_filter(labels: Column) -> Column:
    job_ok = F.col("job_pattern").isNull() | F.coalesce(
        F.regexp(labels["job"], F.concat(F.lit("^(?:"), F.col("job_pattern"), F.lit(")$"))), F.lit(False))
    label_ok = F.col("label_key").isNull() | F.coalesce(
        F.element_at(labels, F.col("label_key")) == F.col("label_value"), F.lit(False))
    return job_ok & label_ok


def select_series(samples: DataFrame, rules: DataFrame, metric_col: str = "metric") -> DataFrame:
    """Samples each rule selects: its metric (or ``metric_col``), job pattern and label equality."""
    r = bounded_broadcast(rules.withColumnRenamed("metric", "rule_metric"))
    joined = samples.join(r, samples["metric"] == r[metric_col if metric_col != "metric" else "rule_metric"])
    return joined.where(_rule_filter(F.col("labels")))


def dedup_ticks(selected: DataFrame, keys: list[str]) -> DataFrame:
    """One value per (keys, lk, ts): equal-ts repeats keep their greatest value."""
    return (selected.withColumn("lk", label_key(F.col("labels")))
            .groupBy(*keys, "lk", "ts").agg(F.max("value").alias("value")))


def align(points: DataFrame, keys: list[str], step: int = STEP_SECONDS,
          lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Latest point per (keys, lk) at every tick within ``lookback`` after it.

    ``points`` has keys, lk, ts, value (one value per ts). Output: keys, lk,
    tick, value, sample_ts.
    """
    ts_us = F.unix_micros("ts")
    first_tick = F.ceil(ts_us / F.lit(step * _US)) * F.lit(step * _US)
    last_tick = ts_us + F.lit(lookback * _US - 1)
    ticks = F.sequence(first_tick, F.greatest(first_tick, last_tick), F.lit(step * _US))
    fanned = points.withColumn("tick_us", F.explode(ticks)).where(F.col("tick_us") <= last_tick)
    latest = fanned.groupBy(*keys, "lk", "tick_us").agg(F.max(F.struct("ts", "value")).alias("_l"))
    return latest.select(*keys, "lk", F.timestamp_micros("tick_us").alias("tick"),
                         F.col("_l.value").alias("value"), F.col("_l.ts").alias("sample_ts"))


def with_previous(points: DataFrame, keys: list[str], step: int = STEP_SECONDS) -> DataFrame:
    """Add ``ts_us``, the previous sample's time ``prev_ts_us`` and the counter increase ``delta``.

    ``points`` has keys, lk, ts, value with one value per ts. The increase
    over the previous sample treats a drop as a reset to zero; the first
    sample of a series has none. Predecessors are found by a window per
    (series, step-long time bucket); a bucket's first sample takes the last
    sample of the latest earlier bucket from a one-row-per-bucket summary,
    so a dense series is split by time rather than held by one task.
    """
    p = (points.withColumn("ts_us", F.unix_micros("ts"))
         .withColumn("_b", F.floor(F.col("ts_us") / F.lit(step * _US))))
    w = Window.partitionBy(*keys, "lk", "_b").orderBy("ts_us")
    p = p.withColumn("_pts", F.lag("ts_us").over(w)).withColumn("_pv", F.lag("value").over(w))
    bw = Window.partitionBy(*keys, "lk").orderBy("_b")
    carried = (p.groupBy(*keys, "lk", "_b")
               .agg(F.max_by(F.struct("ts_us", "value"), "ts_us").alias("_last"))
               .withColumn("_carry", F.lag("_last").over(bw)).select(*keys, "lk", "_b", "_carry"))
    j = p.join(carried, [*keys, "lk", "_b"])
    in_bucket = F.col("_pts").isNotNull()
    prev_ts = F.when(in_bucket, F.col("_pts")).otherwise(F.col("_carry.ts_us"))
    prev_v = F.when(in_bucket, F.col("_pv")).otherwise(F.col("_carry.value"))
    delta = F.when(prev_ts.isNotNull(), F.when(F.col("value") >= prev_v, F.col("value") - prev_v)
                                         .otherwise(F.col("value")))
    return (j.withColumn("prev_ts_us", prev_ts).withColumn("delta", delta)
            .drop("_b", "_pts", "_pv", "_carry"))


def _rate_parts(ts_us: Column, window_start_us: Column) -> list[Column]:
    """Aggregates over the samples in a window (start, t]; see ``_rate``.

    A sample's increase counts only when its predecessor is inside the
    window too, so the window's first sample adds nothing.
    """
    inside = F.col("prev_ts_us") > window_start_us
    return [F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(inside, F.col("delta")).otherwise(F.lit(0.0))).alias("_inc"),
            F.min(ts_us).alias("_lo"), F.max(ts_us).alias("_hi")]


def _rate() -> Column:
    """Per-second increase: needs two samples; no extrapolation to the window's edges."""
    span = (F.col("_hi") - F.col("_lo")) / F.lit(float(_US))
    return F.when(F.col("_n") >= 2, F.col("_inc") / span)


def rate_at_samples(points: DataFrame, keys: list[str], range_col: str) -> DataFrame:
    """Counter rate at every sample time t over (t - range, t].

    Samples are cut into buckets one range wide, so the window of a sample in
    bucket b is a suffix of bucket b - 1 (after t - range) plus a prefix of
    bucket b (up to t). Each sample also places a probe at t - range in
    bucket b - 1. One pass per (series, bucket) gives running counts and
    increase sums in ascending order (the prefix at a sample) and in
    descending order (the suffix after a probe); the probe then meets its own
    sample by an equi-join. No sample is paired with others, so the work per
    bucket grows linearly with its samples.
    """
    rng = F.col(range_col) * F.lit(_US)
    d = with_previous(points, keys).withColumn("b", F.floor(F.col("ts_us") / rng))
    series = [*keys, "lk", range_col]
    inc = F.coalesce(F.col("delta"), F.lit(0.0))
    samples = d.select(*series, "b", "ts_us", inc.alias("inc"), F.lit(1).alias("_s"))
    probes = d.select(*series, (F.col("b") - 1).alias("b"), (F.col("ts_us") - rng).alias("ts_us"),
                      F.lit(0.0).alias("inc"), F.lit(0).alias("_s"))
    rows = samples.unionByName(probes)
    sample_pt = F.when(F.col("_s") == 1, F.struct("ts_us", "inc"))
    # Ascending, a sample at the probe's time comes first (it lies outside the window).
    up = Window.partitionBy(*series, "b").orderBy("ts_us", F.col("_s").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*series, "b").orderBy(F.col("ts_us").desc(), "_s") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        *series, "ts_us", "_s",
        F.sum("_s").over(up).alias("_n_up"), F.sum("inc").over(up).alias("_inc_up"),
        F.first(sample_pt, ignorenulls=True).over(up).alias("_first_up"),
        F.coalesce(F.sum("_s").over(down), F.lit(0)).alias("_n_down"),
        F.coalesce(F.sum("inc").over(down), F.lit(0.0)).alias("_inc_down"),
        F.last(sample_pt, ignorenulls=True).over(down).alias("_first_down"))
    own = rows.where(F.col("_s") == 1).select(*series, "ts_us", "_n_up", "_inc_up", "_first_up")
    before = rows.where(F.col("_s") == 0).select(
        *series, (F.col("ts_us") + rng).alias("ts_us"), "_n_down", "_inc_down", "_first_down")
    j = own.join(before, [*series, "ts_us"])
    first = F.coalesce(F.col("_first_down"), F.col("_first_up"))
    n = F.col("_n_up") + F.col("_n_down")
    # The window's first sample has its predecessor outside: its increase is left out.
    total = F.col("_inc_up") + F.col("_inc_down") - first["inc"]
    span = (F.col("ts_us") - first["ts_us"]) / F.lit(float(_US))
    return j.select(*keys, "lk", F.timestamp_micros("ts_us").alias("ts"),
                    F.when(n >= 2, total / span).alias("rate"))


def rate_at_ticks(points: DataFrame, keys: list[str], range_col: str,
                  step: int = STEP_SECONDS) -> DataFrame:
    """Counter rate at every tick t over (t - range, t]; NULL-free rows only.

    Each sample is fanned out to the ticks whose window holds it and the
    rate's parts are aggregated per (series, tick), partially before the
    shuffle, so no group is ever collected into a list.
    """
    rng_us = F.col(range_col) * F.lit(_US)
    d = with_previous(points, keys, step)
    ts_us = F.col("ts_us")
    first_tick = F.ceil(ts_us / F.lit(step * _US)) * F.lit(step * _US)
    last_tick = ts_us + rng_us - F.lit(1)
    fanned = d.withColumn("tick_us", F.explode(
        F.sequence(first_tick, F.greatest(first_tick, last_tick), F.lit(step * _US)))) \
        .where(F.col("tick_us") <= last_tick)
    grouped = fanned.groupBy(*keys, "lk", "tick_us").agg(*_rate_parts(ts_us, F.col("tick_us") - rng_us))
    return grouped.select(*keys, "lk", F.timestamp_micros("tick_us").alias("tick"),
                          _rate().alias("value")).where(F.col("value").isNotNull())


def conditions(samples: DataFrame, rules: DataFrame, step: int = STEP_SECONDS,
               lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """(rule_id, lk, tick, value, cond) for every rule kind on the tick grid."""
    rkeys = ["rule_id"]
    main = dedup_ticks(select_series(samples, rules), rkeys)
    other = dedup_ticks(select_series(samples, rules.where(F.col("other_metric").isNotNull()),
                                      metric_col="other_metric"), rkeys)
    rule_cols = rules.select("rule_id", "kind", "op", "threshold", "range_seconds")
    r = bounded_broadcast(rule_cols)
    aligned = align(main, rkeys, step, lookback).join(r, "rule_id")
    other_aligned = align(other, rkeys, step, lookback).select(
        "rule_id", "lk", "tick", F.col("value").alias("other_value"))
    thr = aligned.where(F.col("kind") == "threshold").select(
        "rule_id", "lk", "tick", "value",
        F.coalesce(compare(F.col("op"), F.col("value"), F.col("threshold")), F.lit(False)).alias("cond"))
    paired = aligned.where(F.col("kind").isin("ratio", "compare")).join(other_aligned, ["rule_id", "lk", "tick"])
    ratio = F.when(F.col("other_value") != 0, F.col("value") / F.col("other_value"))
    two = paired.select(
        "rule_id", "lk", "tick",
        F.when(F.col("kind") == "ratio", ratio).otherwise(F.col("value")).alias("value"),
        F.coalesce(F.when(F.col("kind") == "ratio", compare(F.col("op"), ratio, F.col("threshold")))
                    .otherwise(compare(F.col("op"), F.col("value"), F.col("other_value"))),
                   F.lit(False)).alias("cond"))
    rate_rules = rule_cols.where(F.col("kind") == "rate")
    rate_points = main.join(bounded_broadcast(rate_rules.select("rule_id", "range_seconds")), "rule_id")
    rates = rate_at_ticks(rate_points, ["rule_id"], "range_seconds", step).join(r, "rule_id")
    rate = rates.select("rule_id", "lk", "tick", "value",
                        F.coalesce(compare(F.col("op"), F.col("value"), F.col("threshold")),
                                   F.lit(False)).alias("cond"))
    return thr.unionByName(two).unionByName(rate)


# Ticks per chunk when looking back for the latest marker (about 8.5 hours of 15 s ticks).
RUN_CHUNK_TICKS = 2048


def latest_marker(df: DataFrame, keys: list[str], idx: str, marker: str, out: str,
                  chunk: int = RUN_CHUNK_TICKS) -> DataFrame:
    """For every row, the greatest ``marker`` at or before its ``idx`` within ``keys``.

    Inside a chunk of ``chunk`` consecutive indexes a window finds it; a
    marker from an earlier chunk is carried through a per-chunk summary (one
    row per chunk). No task ever holds more than one chunk of a key.
    """
    c = df.withColumn("_c", F.floor(F.col(idx) / chunk))
    within = Window.partitionBy(*keys, "_c").orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.max(marker).over(within))
    per_chunk = c.groupBy(*keys, "_c").agg(F.max(marker).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("_carry", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    return (c.join(carried, [*keys, "_c"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_c", "_local", "_carry"))


def runs(conds: DataFrame, step: int = STEP_SECONDS, chunk: int = RUN_CHUNK_TICKS) -> DataFrame:
    """True ticks with the start of their run of consecutive true ticks (``active_since``).

    Ticks are cut into chunks of ``chunk`` consecutive tick indexes. Inside a
    chunk a window compares each true tick with the one before it: a gap
    starts a run. Whether a chunk's first true tick starts a run, and which
    start a chunk inherits, comes from a summary with one row per chunk, so
    no task holds more than one chunk of a series and the condition rows are
    shuffled once.
    """
    keys = ["rule_id", "lk"]
    true = (conds.where("cond").withColumn("_i", F.floor(F.unix_seconds("tick") / step))
            .withColumn("_c", F.floor(F.col("_i") / chunk)))
    w = Window.partitionBy(*keys, "_c").orderBy("_i")
    prev = F.lag("_i").over(w)
    marked = true.withColumn("_start", F.when(prev.isNotNull() & (prev != F.col("_i") - 1), F.col("_i")))
    marked = marked.withColumn("_local", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cw = Window.partitionBy(*keys).orderBy("_c")
    prev_hi = F.lag("_hi").over(cw)
    chunks = (marked.groupBy(*keys, "_c")
              .agg(F.min("_i").alias("_lo"), F.max("_i").alias("_hi"), F.max("_start").alias("_inner"))
              .withColumn("_first", F.when(prev_hi.isNull() | (prev_hi != F.col("_lo") - 1), F.col("_lo")))
              .withColumn("_last", F.coalesce("_inner", "_first")))
    chunks = chunks.withColumn(
        "_carry", F.max("_last").over(cw.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, "_c", "_first", "_carry")
    found = marked.join(chunks, [*keys, "_c"]).withColumn("_g", F.coalesce("_local", "_first", "_carry"))
    return (found.withColumn("active_since", F.timestamp_seconds(F.col("_g") * step))
            .drop("_i", "_c", "_start", "_local", "_first", "_carry"))


def states(conds: DataFrame, rules: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """pending / firing state of every true tick, by the rule's hold time."""
    r = bounded_broadcast(rules.select("rule_id", "hold_seconds"))
    held = runs(conds, step).join(r, "rule_id")
    elapsed = F.unix_seconds("tick") - F.unix_seconds("active_since")
    return held.withColumn("state", F.when(elapsed >= F.col("hold_seconds"), F.lit("firing"))
                                     .otherwise(F.lit("pending")))


def fill_template(template: Column, lk: Column, value: Column) -> Column:
    instance = F.coalesce(F.element_at(labels_of(lk), F.lit("instance")), F.lit(""))
    return F.replace(F.replace(template, F.lit("{instance}"), instance),
                     F.lit("{value}"), plain_decimal(value))


def episodes(st: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """One row per run that reached firing: pending_since, firing_since, resolved_at, value."""
    firing = F.when(F.col("state") == "firing", F.struct("tick", "value"))
    agg = st.groupBy("rule_id", "lk", "_g").agg(
        F.min("active_since").alias("pending_since"),
        F.max("tick").alias("_last"),
        F.min(firing).alias("_f"))
    return agg.where(F.col("_f").isNotNull()).select(
        "rule_id", "lk", "pending_since", F.col("_f.tick").alias("firing_since"),
        (F.col("_last") + F.expr(f"INTERVAL {step} SECONDS")).alias("resolved_at"),
        F.col("_f.value").alias("value"))


def notifications(firing: DataFrame, rule_names: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """Notices per rule name: first, on change, and repeated while unchanged.

    ``firing`` holds (rule_id, lk, tick) of firing ticks. The alert group of
    a rule name at a tick is the sorted set of its firing series; a group
    that appears is announced after the group wait, a changed group at the
    next group interval, an unchanged one every repeat interval. The
    previous tick's group comes from an equi-join on (name, tick - step), and
    each tick finds the change that opened its episode by a chunked look-back.
    """
    named = firing.join(bounded_broadcast(rule_names), "rule_id")
    groups = (named.groupBy("rule_name", "tick").agg(F.array_sort(F.collect_set("lk")).alias("alerts"))
              .withColumn("_i", F.floor(F.unix_seconds("tick") / step)))
    prev = groups.select("rule_name", (F.col("_i") + 1).alias("_i"), F.col("alerts").alias("_prev"))
    marked = (groups.join(prev, ["rule_name", "_i"], "left")
              .withColumn("_new", F.col("_prev").isNull())
              .withColumn("_open", F.when(F.col("_new") | (F.col("_prev") != F.col("alerts")), F.col("_i"))))
    found = latest_marker(marked, ["rule_name"], "_i", "_open", "_episode")
    spans = found.groupBy("rule_name", "_episode").agg(
        F.min("tick").alias("start"), F.max("tick").alias("end"),
        F.first("alerts").alias("alerts"),
        F.max(F.when(F.col("_i") == F.col("_episode"), F.col("_new").cast("int"))).alias("_is_new"))
    wait = F.when(F.col("_is_new") == 1, GROUP_WAIT_SECONDS).otherwise(GROUP_INTERVAL_SECONDS)
    first_at = F.col("start") + F.make_interval(secs=wait.cast("decimal(18,6)"))
    repeats = F.sequence(F.lit(0), F.floor((F.unix_seconds("end") - F.unix_seconds("start"))
                                           / REPEAT_INTERVAL_SECONDS))
    out = spans.withColumn("k", F.explode(repeats))
    notified = first_at + F.make_interval(secs=(F.col("k") * REPEAT_INTERVAL_SECONDS).cast("decimal(18,6)"))
    reason = (F.when(F.col("k") > 0, F.lit("repeat"))
               .when(F.col("_is_new") == 1, F.lit("first")).otherwise(F.lit("changed")))
    return out.select("rule_name", notified.alias("notified_at"), reason.alias("reason"),
                      F.transform("alerts", lambda a: labels_of(a)).alias("alerts"),
                      F.size("alerts").alias("alert_count"))
