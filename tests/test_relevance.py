"""Ranked word search against a plain Python scorer."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from souk.operators import relevance as RL
from souk.plans import moderation, search
from souk.plans.common import tables
from tests.conftest import normalized


def _words(text):
    """Runs of letters and decimal digits; \\w also takes the underscore, marks and other numerals."""
    return ["".join(run).lower() for run in re.findall(r"(?:[^\W_](?<![̀-ͯ]))+", text or "")]


def _ranked(entries: dict[int, list[str]], queries: dict[str, set[str]], top: int):
    counts = {position: Counter(words) for position, words in entries.items()}
    held = Counter(word for own in counts.values() for word in own)
    mean = sum(map(len, entries.values())) / len(entries)
    result = []
    for query, asked in queries.items():
        scored = []
        for position, own in counts.items():
            relevance = sum(math.log(1 + (len(entries) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * own[w]
                            / (own[w] + 0.3 + 0.9 * len(entries[position]) / mean) for w in asked if w in own)
            if round(relevance, 6) > 0:
                scored.append((-round(relevance, 6), position))
        result += [(query, rank, position, -relevance) for rank, (relevance, position) in enumerate(sorted(scored)[:top], 1)]
    return result


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ranked_searches_equal_a_plain_scorer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records, catalog, bans = tables(spark, data_dir, "search_messages", "catalog", "bans")
    approved = moderation.approved_catalog(catalog, bans).collect()
    entries = {e.position: _words(" ".join([e.name or "", e.description or "", *(t or "" for t in e.tags or []), e.brand or "", e.category or ""]))
               for e in approved}
    queries = {r.query: set(_words(r.query)) for r in search.search_events(records).select("query").distinct().collect()}
    got = search.rank_searches(spark, data_dir).select("query", "rank", "position", "relevance").collect()
    assert normalized(got) == normalized(_ranked(entries, queries, 10)) and got


def test_common_words_are_skipped_without_loss(spark):
    """Entries in which one word is everywhere and many weights are equal; repeated entries each rank."""
    draw = random.Random(7)
    entries = {i: ["лампа"] * draw.randint(1, 3) + draw.choices(["красная", "синяя", "led", "x1", "для", "дома"], k=draw.randint(0, 5))
               for i in range(300)}
    entries |= {1000 + i: entries[5] for i in range(20)}
    queries = {"a": {"лампа"}, "b": {"лампа", "led"}, "c": {"led", "x1", "дома", "лампа"}, "d": {"нет"}, "e": {"нет", "синяя"}}
    index = RL.word_index(spark.createDataFrame(list(entries.items()), "position long, words array<string>"))
    asked = spark.createDataFrame([(q, w) for q, ws in queries.items() for w in ws], "query string, word string")
    got = RL.best_entries(index, asked, 10).select("query", "rank", "position", "relevance").collect()
    assert normalized(got) == normalized(_ranked(entries, queries, 10))


def test_words_keep_letters_and_digits_only(spark):
    row = spark.sql("select 'Чайник-LED_2 ёж½ №5, 10%' as text").select(RL.words(F.col("text")).alias("w")).first()
    assert row.w == ["чайник", "led", "2", "ёж", "5", "10"]
