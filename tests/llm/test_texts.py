"""Text collection jobs against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_unwanted
from souk.llm import main_text, similar_vectors
from souk.llm.packing import pack_sequences
from souk.llm.pseudonyms import luhn_sum, with_pseudonyms
from souk.llm.quality import judged, train
from souk.llm.repeated_passages import remove_repeated_passages
from souk.llm.similar_texts import similar_text_groups
from souk.llm.source_mixing import mixed, schedule
from souk.llm.token_counts import count_trees, edited_counts
from souk.llm.tables import read
from souk.llm.tokens import default_vocabulary, word_tokenizer

# Extra columns whose names also occur inside the jobs.
SCHEMA = "doc_id long, text string, lang string, source string, id string, root long, size int, key string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 12, 60, 200]))) for _ in range(40)]
    texts = list(base)
    for text in base[:25]:
        own = text.split()
        for _ in range(draw.randint(1, 3)):
            own[draw.randrange(len(own))] = "new"
            texts.append(draw.choice([" ", "\n", " \t "]).join(own))
    passage = " ".join(draw.choices(vocabulary, k=50))
    texts += [f"{t} {passage} tail" for t in base[30:]] + [" ".join(["again"] * 90), base[0].upper(), base[1], "one", "one"]
    return [*enumerate(texts), (900, None), (901, ""), (902, " \n "), (903, "Straße 日本語 don't <|endoftext|> " * 30)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(
        [(i, t, ["en", None][i % 5 == 0], ["a", "b", "c", None][i % 7 % 4], "x", 1, 2, None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_form_the_groups_of_all_pairs(docs, rows):
    sets = {}
    for i, t in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(own[j:j + 5]) for j in range(max(len(own) - 4, 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_passages_go_and_the_rest_stays(docs, rows):
    own = {i: words(t) for i, t in rows}
    windows = Counter(tuple(w[j:j + 35]) for w in own.values() for j in range(len(w) - 34))
    want = {}
    for i, w in own.items():
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()} == want


def test_packed_tokens_are_those_of_the_texts(docs, rows):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    pieces = pack_sequences(docs, default_vocabulary(), size=256).toPandas().sort_values(["id", "start"])
    for i, text in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in pieces[pieces.id == i].itertuples():
            assert p.start == at and p.tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256 and not ends[-1] & (ends[-1] - 1)


def test_mix_meets_targets_and_repeats(docs, rows):
    plan = schedule(docs).toPandas()
    assert plan.target.groupby(plan.source, dropna=False).first().sum() == pytest.approx(plan["size"].sum())
    assert (plan.taken <= 3 * plan["size"]).all()
    for _, own in plan.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
    assert schedule(docs).orderBy("id").collect() == schedule(docs.repartition(5)).orderBy("id").collect()
    drawn = mixed(docs)
    assert drawn.columns == docs.columns and drawn.count() == plan.copies.sum()


def test_a_long_text_does_not_move_its_source_off_target(spark):
    rows = [(i, "w " * (6000 if i in (3, 44) else 100 + i), "ab"[i % 2]) for i in range(120)]
    plan = schedule(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, own in plan.groupby("source"):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.02)
    due = np.concatenate(plan.moments.tolist())
    assert ((due >= 0) & (due <= 1)).all() and len(due) == plan.copies.sum()


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card number is a public test number.
    text = "Ann.Lee7@mail.example, 4111 1111 1111 1111, +1 (516) 555-2642, 10.1.2.3, 123-45-6789, 1980-02-29, +1 (017) 555-7713"
    keep = "4111 1111 1111 1112 version 2.0.1, 2021-02-30, 1234567"
    df = spark.createDataFrame([(1, text), (2, f"x {text} x"), (3, keep), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in with_pseudonyms(df, "key").collect()}
    assert got[2] == f"x {got[1]} x" and got[3] == keep and got[4] is None and got[5] == ""
    assert not set(text.split(", ")) & set(got[1].split(", "))
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@mail\.example, 4\d{3} \d{4} \d{4} \d{4}, \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}, "
                        r"(\d+\.){3}\d+, \d{3}-\d\d-\d{4}, \d{4}-\d\d-\d\d, \+1 \([01]\d\d\) [2-9]\d\d-\d{4}", got[1])
    card = got[1].split(", ")[1].replace(" ", "")
    assert spark.range(1).select(luhn_sum(F.lit(card)) % 10).first()[0] == 0


def test_every_form_of_a_phone_number_gets_the_same_pseudonym(spark):
    # Made-up numbers.
    forms = ["+14155552671", "+1 4155552671", "+1 415 555 2671", "+1 (415) 555-2671", "+1-415-555-2671", "415 555 2671", "415-555-2671",
             "415.555.2671", "(415)-555-2671", "(415) 555-2671", "(415)555-2671", "1 415 555 2671", "1-415-555-2671"]
    df = spark.createDataFrame([(i, f"call {form}, or write") for i, form in enumerate(forms)], "doc_id long, text string")
    got = [r.text for r in with_pseudonyms(df, "key").orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", t) for t in got] == [re.sub(r"\d", "0", f"call {form}, or write") for form in forms]
    new = {re.sub(r"\D", "", t)[-10:] for t in got}
    assert len(new) == 1 and new != {"4155552671"}


def test_cards_beside_other_numbers_are_replaced(spark):
    # Public test numbers of cards; the numbers beside them are made up.
    four, plain = "4111 1111 1111 1111", "4111111111111111"
    beside = [f"{plain} 12/27", f"{four} 123", f"2024 {four}", f"{four} 2027", f"2024 2025 {four} 2027 123", f"{plain} 123", f"12 {plain}",
              f"{plain}-123", f"2024-{four.replace(' ', '-')}", f"3782 822463 10005 {four}", f"3056 930902 5904 {four} 99", f"{four} {four}"]
    cards = [plain, four, four.replace(" ", "-"), "3782 822463 10005", "3056 930902 5904"]
    dated = f"{four} 2027-03-01, {four} 415 555 2671"
    texts = [*cards, *beside, dated, "6212 3456 7890 0000 003", "2024 2025 2026 2027 2028"]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in with_pseudonyms(df, "key").orderBy("doc_id").collect()]
    new = dict(zip(cards, got))
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in new.items())
    either = "|".join(cards)
    assert got[5:17] == [re.sub(either, lambda m: new[m[0]], t) for t in beside]
    assert got[17].count(new[four]) == 2 and "2027-03-01" not in got[17] and "555 2671" not in got[17]
    assert got[18] != texts[18] and got[19] == texts[19]


def test_unwanted_texts_are_told_apart(spark):
    draw = random.Random(3)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(60)) for _ in range(600)]
    bad = [i % 4 == 0 for i in range(600)]
    texts = spark.createDataFrame([(i, t + " rotten" * b, "s", None) for i, (t, b) in enumerate(zip(plain, bad))],
                                  "id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, b) for i, b in enumerate(bad) if i < 300], "id long, unwanted boolean")
    found = {r.id: r.unwanted > 0.5 for r in judged(texts, train(texts, labels)).collect()}
    assert np.mean([found[i] == bad[i] for i in range(300, 600)]) > 0.97


def test_token_counts_follow_edits(spark, docs, rows):
    draw, tokenizer = random.Random(9), Tokenizer.from_file(default_vocabulary())
    texts, edits = {i: t or "" for i, t in rows}, []
    for i in list(texts):
        for turn in range(3):
            start, removed, new = draw.randint(0, len(texts[i])), draw.randint(0, 900), draw.choice(["", "ab", " c d ", "é" * 500])
            edits.append((i, turn, start, removed, new))
            texts[i] = texts[i][:start] + new + texts[i][start + removed:]
    table = spark.createDataFrame(edits, "id long, turn int, start long, removed long, inserted string")
    trees = count_trees(docs, default_vocabulary())
    got = {r.id: r.tokens_after for r in edited_counts(docs, trees, table, default_vocabulary()).collect()}
    assert got == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


def test_vectors_link_within_their_label(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(12, 8))
    vectors = [(base[i % 12] + draw.normal(size=8) * 0.07).tolist() for i in range(150)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, []]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    parity = np.arange(150) % 2
    links = (unit @ unit.T >= 0.98) & (parity[:, None] == parity) & ~np.eye(150, dtype=bool)
    roots = similar_vectors.local_groups(links, np.arange(150))
    want = {i: (int(links[i].sum()), int(roots[i])) for i in range(150)} | {r[0]: (0, r[0]) for r in rows[150:]}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.id: (r.n_links, r.component_id) for r in similar_vectors.similar_vector_groups(df).collect()} == want


def test_main_text_of_pages(spark):
    weights = main_text.train(*main_text.template_pages(500, seed=1))
    pages, labels = main_text.template_pages(200, seed=2)
    assert np.mean(np.concatenate(main_text.label(pages, weights)) == np.concatenate(labels)) > 0.98
    page = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title &amp; more</h1><p>First\n part <b>bold</b>.<p>Second" \
           "</article><footer>&copy; Someone</footer>"
    df = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(df, weights).collect()}
    assert got == {1: "Title & more First part bold. Second", 2: "", 3: "", 4: ""}


def test_word_ids_equal_those_of_the_whole_tokenizer():
    """Made-up words, among them letters that become a letter and a mark in lower case."""
    whole, own, draw = Tokenizer.from_file(default_vocabulary()), word_tokenizer(default_vocabulary()), random.Random(12)
    for _ in range(20_000):
        text = "".join(draw.choices([*"abLXé1,.'!-)", "İ", "ß", "ſ", " ", "Ǆ", "’"], k=draw.randint(1, 8)))
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_judged_documents_keep_columns_named_like_the_results(spark, sf0001):
    """The documents carry columns of their own that are called as what is added."""
    documents = read(spark, sf0001, "documents").withColumns({name: F.lit("own") for name in ("expected", "unwanted", "evidence", "id")})
    kept = drop_unwanted(spark, documents, sf0001)
    assert kept.columns == documents.columns and kept.where("expected = 'own' and unwanted = 'own'").count() == kept.count() > 0
