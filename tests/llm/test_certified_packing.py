"""Packing into few sequences: every token once, bounds that hold, exchanges between parts."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from souk.llm.byte_tokens import byte_tokenizer, default_byte_vocabulary
from souk.llm.certified_packing import best_fit, least_sequences, pack_certified

COLUMNS = "doc_id long, text string, piece string, sequence_id long"


def _fewest(lengths, size):
    """The fewest sequences, by trying every order of the pieces."""
    best = len(lengths)
    for order in set(itertools.permutations(lengths)):
        used, room = 0, 0
        for length in order:
            if length > room:
                used, room = used + 1, size
            room -= length
        best = min(best, used)
    return best


def test_bound_is_never_above_the_fewest_sequences():
    draw = random.Random(3)
    reached = 0
    for _ in range(150):
        size = draw.choice([7, 10, 16])
        lengths = [draw.randint(1, size - 1) for _ in range(draw.randint(1, 6))]
        bound = np.ceil(least_sequences(np.bincount(lengths, minlength=size + 1)) - 1e-6)
        sequence, offset, left = best_fit(np.array(lengths), size)
        fewest = _fewest(lengths, size)
        assert bound <= fewest <= len(left)
        reached += bound == fewest
        for own in range(len(left)):
            mine = sorted((o, n) for s, o, n in zip(sequence, offset, lengths) if s == own)
            assert [o for o, _ in mine] == [sum(n for _, n in mine[:i]) for i in range(len(mine))]
            assert sum(n for _, n in mine) == size - left[own]
    assert reached > 100


def test_ids_equal_those_of_the_whole_tokenizer():
    """Made-up strings of letters, marks, blanks and special tokens."""
    whole, own = Tokenizer.from_file(default_byte_vocabulary()), byte_tokenizer(default_byte_vocabulary())
    draw = random.Random(5)
    parts = [*"abcXY09.,'-", *" " * 8, "  ", "\n", "\t", "\x1c", "\xa0", "é", "é", "İ", "漢", "😀", "▁", "<|endoftext|>", "'s", "the"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    assert [ids.tolist() for ids in own.encode(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("part_pieces", [50_000, 8])
def test_every_token_lies_in_one_place(spark, part_pieces):
    """Null, empty, repeated and very long texts, a null id, and columns named as those of the result."""
    draw = random.Random(1)
    texts = [None, "", "one", "one", "word " * 700, " ".join(draw.choices(["blue", "tree", "Ünder", "7"], k=5000))]
    texts += [" ".join(["tree"] * draw.randint(1, 90)) for _ in range(60)]
    rows = [(i if i != 2 else None, text, "x", 7) for i, text in enumerate(texts)] + [(9, "again and again", "x", 7)] * 5
    got = pack_certified(spark.createDataFrame(rows, COLUMNS), default_byte_vocabulary(), size=128, part_pieces=part_pieces).collect()

    whole, want = Tokenizer.from_file(default_byte_vocabulary()), []
    for own, text, _, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        want += [(own, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((tuple(row)[:5] for row in got), key=repr) == sorted(want, key=repr)

    sequences = {}
    for row in got:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    bound = np.ceil(least_sequences(np.bincount([n for _, _, _, n, _ in want if n < 128], minlength=129)) - 1e-6)
    assert len(sequences) - sum(n == 128 for _, _, _, n, _ in want) <= bound + (1 if part_pieces == 50_000 else 3)


def test_empty_table_gives_no_pieces(spark):
    assert pack_certified(spark.createDataFrame([], COLUMNS), default_byte_vocabulary()).collect() == []
