"""Phrase mining against a plain Python count, and the guarantee of its summaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from souk.llm.phrases import Summary, _counted, collocations


def _expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        known = {phrase: count for phrase, count in found.items() if count >= least}
        ranked = []
        for phrase, a in known.items():
            inside = any(known[other] >= a and phrase in {other[i:i + len(phrase)] for i in range(len(other))}
                         for other in known if len(other) > len(phrase))
            if len(phrase) > 1 and not inside:
                score, k = min((1000 * a * total[lang] // (known[phrase[:k]] * known[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), known[phrase[:k]], known[phrase[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def test_phrases_equal_plain_counts(spark):
    """Null and empty texts and languages, repeated rows, marks and blanks between words, ties, one very long text."""
    draw = random.Random(2)
    words = ["New", "york", "the", "Ägypten", "über", "a-b", "x", "harbour", "\xa0", "(now)"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ". ", ",", "\n", "!?"]
    def text(n):
        return "".join(draw.choice(words) + draw.choice(gaps) for _ in range(n))
    rows = [(text(draw.randint(0, 40)), draw.choice(["en", "de", None, ""])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("only once here", "fr")] + [("stand side by side today", "en")] * 9 + [(text(9000), "en")]
    docs = spark.createDataFrame([(*row, 1, "p") for row in rows], "text string, lang string, partition long, phrase string").repartition(4)
    for least, top in ((3, 2000), (8, 15)):
        got = collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == _expected(rows, least, top)


def test_summary_keeps_every_frequent_key():
    """Merged in many small parts with a hundredth of the room that all keys would take."""
    draw = np.random.default_rng(4)
    keys = np.r_[draw.integers(0, 100_000, 60_000), np.repeat(np.arange(20), 700)].astype(np.uint64)
    draw.shuffle(keys)
    summary = Summary(len(keys) // 700 + 1)
    for part in np.array_split(keys, 50):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    assert summary.missed < 700
    known, counts = np.unique(keys, return_counts=True)
    assert set(known[counts >= 700]) <= set(summary.frequent(700))


def test_empty_table_gives_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counts_of_a_phrase_take_eight_bytes():
    """All phrases of a task are shuffled, so each is sent as a short hash and a count."""
    texts = [" ".join(f"w{i}" for i in range(n, n + 500)) for n in range(0, 5_000, 250)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    phrases = sum(len({tuple(range(i, i + n)) for t in range(0, 5_000, 250) for i in range(t, t + 501 - n)}) for n in range(1, 6))
    (counted,) = _counted(iter([batch]))
    sent = {name: b"".join(counted.column(name).to_pylist()) for name in ("hashes", "counts")}
    assert len(sent["hashes"]) + len(sent["counts"]) <= 8 * phrases
    assert np.frombuffer(sent["counts"], "<u4").sum() == len(texts) * (500 + 499 + 498 + 497 + 496)
