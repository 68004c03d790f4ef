"""Large families of like texts: few comparisons at a time, and no link missed."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from souk.llm import components, similar_texts


def test_pairs_of_a_meeting_grow_with_its_texts(spark):
    """A tenth of the texts stand apart from one large group."""
    for n in (1_000, 4_000):
        members = spark.range(n).select(F.lit(1).alias("meeting"), F.col("id").alias("text_class"), F.lit(100).alias("size"), F.lit(0).alias("place"),
                                        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("root"))
        pairs = similar_texts._in_circles(members, similar_texts._circles(members), 1)
        assert 0 < pairs.count() <= 2 * (similar_texts.PAIRS_PER_TEXT * n + similar_texts.FEW_PAIRS)


def test_no_link_is_missed_over_several_turns(spark, monkeypatch):
    """Made-up texts that each differ from a common one in some words, compared a few at a time."""
    monkeypatch.setattr(similar_texts, "PAIRS_PER_TEXT", 1)
    monkeypatch.setattr(similar_texts, "FEW_PAIRS", 1)
    draw = random.Random(5)
    texts = []
    for i in range(120):
        words = [f"w{k}" for k in range(150)]
        for k in draw.sample(range(150), draw.randint(1, 7)):
            words[k] = f"x{i}-{k}"
        texts.append(words)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 100 * len(one & other) >= 75 * len(one | other):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.id: row.component_id for row in similar_texts.similar_text_groups(docs).collect()}
    assert found == dict(enumerate(root))
    assert 1 < len(set(root)) < len(root)


def test_only_texts_that_meet_others_are_fetched(spark, monkeypatch):
    """Made-up texts: two near copies among many that share nothing."""
    fetched, save = [], similar_texts.saved

    def saved(df, job):
        table = save(df, job)
        if table.columns == ["text_class", "text"]:
            fetched.append(table.count())
        return table

    monkeypatch.setattr(similar_texts, "saved", saved)
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(40))) for i in range(50)]
    rows.append((50, rows[7][1] + " more"))
    found = similar_texts.similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == {i: 7 if i == 50 else i for i in range(51)}
    assert fetched == [2]


def test_components_over_one_and_several_tasks(spark, monkeypatch):
    """A long chain, a hub, a repeated link, a link to itself and one with a null."""
    chain = [(i, i + 1) for i in range(100, 160)]
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([*chain, *((5, i) for i in range(10, 40)), (11, 5), (70, 70), (80, None)], "a long, b long").repartition(6)
    wanted = {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(10, 40)}}
    for size in (components.LINKS_PER_TASK, 20):
        monkeypatch.setattr(components, "LINKS_PER_TASK", size)
        found = components.connected_components(links, "a", "b").collect()
        assert len(found) == len(wanted) and {r.node: r.root for r in found} == wanted
