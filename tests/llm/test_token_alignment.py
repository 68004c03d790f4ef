"""Token alignment against a plain Python comparison of both vocabularies' byte ranges."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from souk.llm.byte_tokens import byte_of_letter, default_byte_vocabulary
from souk.llm.token_alignment import aligned_tokens, default_piece_vocabulary, merge


def _ranges(sizes):
    ends = list(accumulate(sizes))
    return list(zip([0, *ends], ends))


def _expected(rows):
    a, letters = Tokenizer.from_file(default_byte_vocabulary()), byte_of_letter()
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=default_piece_vocabulary())
    held, texts = Counter(), []
    for own, text in rows:
        whole = f" {text}".encode()
        left = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        left_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in left]
        right_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
        if not text or b"".join(left_bytes) != whole or b"".join(right_bytes) != whole:
            texts.append((own, 0, 0, 0, [], ""))
            continue
        ranges = _ranges(map(len, left_bytes)), _ranges(map(len, right_bytes))
        links = [(i, j) for i, (p, q) in zip(left, ranges[0]) for j, (r, s) in zip(right, ranges[1]) if p < s and r < q]
        ends = sorted({q for _, q in ranges[0]} & {q for _, q in ranges[1]})
        groups = [[",".join(str(i) for i, (_, q) in zip(ids, own_ranges) if low < q <= high) for ids, own_ranges in zip((left, right), ranges)]
                  for low, high in zip([0, *ends], ends)]
        held.update(set(links))
        texts.append((own, len(left), len(right), len(ends), links,
                      hashlib.sha256(";".join("|".join(group) for group in groups).encode()).hexdigest()))
    best = Counter()
    for (i, _), count in held.items():
        best[i] = max(best[i], count)
    return [(own, n_a, n_b, n, len(links), digest, sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
            for own, n_a, n_b, n, links, digest in texts]


def test_alignment_equals_plain_comparison(spark):
    """Odd rows: null, empty, repeated, special tokens' strings, bytes outside both vocabularies, a text of many lanes."""
    texts = [None, "", "The lighthouse keeper counted ships.", "The lighthouse keeper counted ships.", "<|endoftext|> and <s> as text",
             "Übergrößenträger naïve 漢字 😀 \x00", "  two  blanks\n\nand lines ", "has ▁ inside", "lighthouse",
             "unbelievably " * 900 + "end", "x" * 1500]
    rows = [(i if i != 3 else None, text, 1, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk long, pairs string").repartition(3)
    got = aligned_tokens(docs, default_byte_vocabulary(), default_piece_vocabulary()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_expected([row[:2] for row in rows]), key=repr)


def test_merge_of_texts_without_common_ends_inside():
    links = merge(np.array([2, 5, 6]), np.array([1, 6]), np.array([0, 0, 3]), np.array([0, 0, 2]))
    assert sorted(zip(links[0].tolist(), links[1].tolist())) == [(0, 0), (0, 1), (1, 1), (2, 1)]
    assert (links[2].tolist(), links[3].tolist()) == ([2], [1])


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, default_byte_vocabulary(), default_piece_vocabulary()).collect() == []
