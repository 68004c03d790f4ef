"""Alert states against a direct, tick-by-tick evaluation in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from souk.plans import alerts as AP

STEP, LOOKBACK = 15, 300


def _selected(samples, rule, metric):
    out = defaultdict(dict)
    for s in samples:
        if s.metric != metric:
            continue
        if rule.job_pattern is not None:
            job = s.labels.get("job")
            if job is None or not re.fullmatch(rule.job_pattern, job):
                continue
        if rule.label_key is not None and s.labels.get(rule.label_key) != rule.label_value:
            continue
        key = tuple(sorted(s.labels.items()))
        t = int(s.ts.timestamp() * 1_000_000)
        out[key][t] = max(out[key].get(t, s.value), s.value)
    return out


def _latest(points, tick):
    inside = [t for t in points if tick - LOOKBACK * 10**6 < t <= tick]
    return points[max(inside)] if inside else None


def _rate(points, tick, rng):
    inside = sorted(t for t in points if tick - rng * 10**6 < t <= tick)
    if len(inside) < 2:
        return None
    inc = 0.0
    for a, b in zip(inside, inside[1:]):
        va, vb = points[a], points[b]
        inc += vb - va if vb >= va else vb
    return inc / ((inside[-1] - inside[0]) / 10**6)


def _cmp(op, a, b):
    return {"==": a == b, ">": a > b, "<": a < b}[op]


def _expected(samples, rules):
    rows = set()
    for rule in rules:
        main = _selected(samples, rule, rule.metric)
        other = _selected(samples, rule, rule.other_metric) if rule.other_metric else {}
        for key, pts in main.items():
            span = rule.range_seconds if rule.kind == "rate" else LOOKBACK
            ticks = sorted({((t // 10**6 + STEP - 1) // STEP + k) * STEP * 10**6
                            for t in pts for k in range(span // STEP + 1)})
            start = None
            prev = None
            for tick in ticks:
                value, cond = None, False
                if rule.kind == "threshold":
                    value = _latest(pts, tick)
                    cond = value is not None and _cmp(rule.op, value, rule.threshold)
                elif rule.kind in ("ratio", "compare"):
                    left = _latest(pts, tick)
                    right = _latest(other.get(key, {}), tick)
                    if left is not None and right is not None:
                        if rule.kind == "ratio":
                            value = left / right if right != 0 else None
                            cond = value is not None and _cmp(rule.op, value, rule.threshold)
                        else:
                            value, cond = left, _cmp(rule.op, left, right)
                else:
                    value = _rate(pts, tick, rule.range_seconds)
                    cond = value is not None and _cmp(rule.op, value, rule.threshold)
                if not cond:
                    start = None
                    continue
                if start is None or prev != tick - STEP * 10**6:
                    start = tick
                prev = tick
                state = "firing" if (tick - start) // 10**6 >= rule.hold_seconds else "pending"
                rows.add((rule.rule_id, key, tick, state, start, round(value, 6)))
    return rows


def test_alert_states_match_direct_evaluation(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet").collect()
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet").collect()
    want = _expected(samples, rules)
    got = {(r.rule_id, tuple(sorted(r.labels.items())), int(r.tick.timestamp() * 10**6), r.state,
            int(r.active_since.timestamp() * 10**6), round(r.value, 6))
           for r in AP.alert_states(spark, sf001).collect()}
    assert got == want


def test_run_starts_carry_across_chunks(spark):
    from datetime import datetime, timedelta

    from souk.operators import alerts as AL
    base = datetime(2026, 3, 1)
    # made-up condition ticks: a 20-tick run, a gap, a 3-tick run, and a second series
    flags = [True] * 20 + [False] + [True] * 3 + [False, False] + [True] * 9
    rows = [(1, "a", base + timedelta(seconds=15 * i), float(i), f) for i, f in enumerate(flags)]
    rows += [(1, "b", base + timedelta(seconds=15 * i), 0.0, i % 7 != 3) for i in range(30)]
    conds = spark.createDataFrame(rows, "rule_id bigint, lk string, tick timestamp, value double, cond boolean")

    def starts(chunk):
        return sorted((r.lk, r.tick, r.active_since) for r in AL.runs(conds, chunk=chunk).collect())

    want = []
    for lk in ("a", "b"):
        since = None
        for _, key, tick, _, cond in sorted((r for r in rows if r[1] == lk), key=lambda r: r[2]):
            since = (since or tick) if cond else None
            if cond:
                want.append((lk, tick, since))
    want.sort()
    for chunk in (1, 2, 3, 4, 7, 1_000_000):
        assert starts(chunk) == want, chunk


def test_monitoring_summary_counts_firing_at_instant(spark, sf001):
    from souk.operators import alerts as AL
    states = AP.alert_states(spark, sf001)
    firing = states.where("state = 'firing'").orderBy("tick").first()
    at = firing.tick.strftime("%Y-%m-%d %H:%M:%S")
    want = states.where((states.tick == firing.tick) & (states.state == "firing")).count()
    row = AP.monitoring_summary(spark, sf001, pattern="up|.*_count", at=at).first()
    assert row.active_alerts == want > 0
    names = sorted(r.metric for r in spark.read.parquet(f"{sf001}/metric_samples.parquet")
                   .select("metric").distinct().collect()
                   if re.fullmatch("up|.*_count", r.metric))[:5]
    assert row.metric_names == names
    assert AL.STEP_SECONDS == 15


def test_notifications_follow_group_changes(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from souk.operators import alerts as AL
    base = datetime(2026, 3, 1)
    a = [("job", "a")]
    b = [("job", "b")]
    # made-up firing ticks: series a for 2 hours, series b joins after 10 minutes,
    # then a gap and a new episode
    rows = [(1, a, base + timedelta(seconds=15 * i)) for i in range(480)]
    rows += [(1, b, base + timedelta(seconds=15 * i)) for i in range(40, 60)]
    rows += [(1, a, base + timedelta(hours=3))]
    firing = spark.createDataFrame(rows, "rule_id bigint, lk array<struct<key:string,value:string>>, tick timestamp")
    names = spark.createDataFrame([(1, "r")], "rule_id bigint, rule_name string")
    got = sorted((r.notified_at, r.reason, r.alert_count)
                 for r in AL.notifications(firing, names).collect())
    t = lambda s: base + timedelta(seconds=s)
    assert got == [(t(10), "first", 1), (t(600 + 10), "changed", 2), (t(900 + 10), "changed", 1),
                   (t(900 + 10 + 3600), "repeat", 1), (t(3 * 3600 + 10), "first", 1)]
    chunked = sorted(map(tuple, AL.latest_marker(
        firing.withColumn("_i", F.floor(F.unix_seconds("tick") / 15))
              .withColumn("_m", F.when(F.col("_i") % 97 == 0, F.col("_i"))),
        ["rule_id"], "_i", "_m", "o", chunk=5).select("_i", "o").collect()))
    whole = sorted(map(tuple, AL.latest_marker(
        firing.withColumn("_i", F.floor(F.unix_seconds("tick") / 15))
              .withColumn("_m", F.when(F.col("_i") % 97 == 0, F.col("_i"))),
        ["rule_id"], "_i", "_m", "o", chunk=10**9).select("_i", "o").collect()))
    assert chunked == whole


def _expected_rates(samples, rules):
    rows = set()
    for rule in rules:
        if rule.kind != "rate":
            continue
        for key, pts in _selected(samples, rule, rule.metric).items():
            for t in pts:
                r = _rate(pts, t, rule.range_seconds)
                rows.add((rule.rule_id, key, t, None if r is None else round(r, 6)))
    return rows


def _got_rates(df):
    return {(r.rule_id, tuple(sorted(r.labels.items())), int(r.ts.timestamp() * 10**6),
             None if r.rate is None else round(r.rate, 6)) for r in df.collect()}


def test_counter_rate_matches_direct_evaluation(spark, sf001, odd):
    for folder in (sf001, odd):
        samples = spark.read.parquet(f"{folder}/metric_samples.parquet").collect()
        rules = spark.read.parquet(f"{folder}/alert_rules.parquet").collect()
        assert _got_rates(AP.counter_rate(spark, folder)) == _expected_rates(samples, rules)


def test_counter_rate_of_a_dense_series_with_resets(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from souk.operators import alerts as AL
    base = datetime(2026, 3, 1)
    # made-up counter sampled every 2 s: it climbs, resets twice and repeats a timestamp
    values = [float((i * 7) % 50) for i in range(400)]
    rows = [(1, "a", base + timedelta(seconds=2 * i), v) for i, v in enumerate(values)]
    rows.append((1, "a", base + timedelta(seconds=10), 999.0))
    df = spark.createDataFrame(rows, "rule_id bigint, lk string, ts timestamp, value double") \
        .withColumn("range_seconds", F.lit(60))
    points = AL.dedup_ticks(df.withColumn("labels", F.create_map(F.lit("k"), F.col("lk"))), ["rule_id"]) \
        .withColumn("range_seconds", F.lit(60))
    got = {(int(r.ts.timestamp() * 10**6), None if r.rate is None else round(r.rate, 6))
           for r in AL.rate_at_samples(points, ["rule_id"], "range_seconds").collect()}
    pts = {}
    for _, _, ts, v in rows:
        t = int(ts.timestamp() * 10**6)
        pts[t] = max(pts.get(t, v), v)
    want = {(t, None if (r := _rate(pts, t, 60)) is None else round(r, 6)) for t in pts}
    assert got == want
