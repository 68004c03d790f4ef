"""Token ids of a byte-level BPE vocabulary, and the bytes that each id stands for."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How a byte-level vocabulary cuts a text before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# A single blank between other characters. Vocabularies that let blanks only begin a
# token encode what stands between such blanks independently.
BLANK = re.compile(r"(?<=\S) (?=\S)")

# Distinct words remembered at a time, so memory stays bounded.
REMEMBERED = 300_000


def split_words(text: str) -> list[str]:
    """Cut a text at its single blanks."""
    if "  " in text or "\n " in text or " \n" in text or text[:1] == " " or text[-1:] == " " \
            or not text.replace("\n", "").isprintable():
        return BLANK.split(text)
    return text.split(" ")


class Remembered(dict):
    """Packed ids of a blank and a word, by word; each distinct word is encoded once.

    encode: gives the ids of a blank and a text; tokens: the bytes of every id.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], tokens: list[bytes]):
        self.encode = encode
        self.begins = np.array([token.startswith(b" ") for token in tokens])

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word).tobytes()
        return ids

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the new words of some texts in one go and tell them apart by the blanks that begin them.

        Words with blanks of their own are left until they are asked for.
        """
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in set().union(*texts) if w and w not in self and w == w.strip() and " " not in w and "▁" not in w]
        ids = self.encode(" ".join(new)) if new else np.zeros(0, np.uint32)
        edges, packed = np.flatnonzero(self.begins[ids]).tolist(), ids.tobytes()
        if len(edges) == len(new):
            self.update(zip(new, (packed[4 * a:4 * b] for a, b in zip(edges, [*edges[1:], len(ids)]))))


def default_byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Encodes texts with a byte-level vocabulary file whose ids follow its merges.

    Gives the ids of the ``tokenizers`` library, but encodes each distinct word once.
    """

    def __init__(self, vocabulary: str):
        whole = Tokenizer.from_file(vocabulary)
        self.special = {token.content: i for i, token in whole.get_added_tokens_decoder().items()}
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in whole.get_vocab(with_added_tokens=True).items() if token not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.tokens = [b""] * whole.get_vocab_size()
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token

        self.words = Remembered(lambda text: self._whole(f" {text}", False), self.tokens)

    def _whole(self, text: str, special: bool) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit numbers; special tokens' strings are those tokens."""
        split = [split_words(text) for text in texts]
        self.words.learn([words[1:] for words in split])
        known = self.words.__getitem__
        return [self._whole(text, True) if any(token in text for token in self.special) else
                np.frombuffer(self._whole(first, False).tobytes() + b"".join(map(known, words)), np.uint32)
                for text, (first, *words) in zip(texts, split)]

    def encode_after_blank(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of a blank and each text, given as its words; special tokens' strings are plain text."""
        self.words.learn(texts)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32) for words in texts]


_loaded: dict[str, ByteTokenizer] = {}


def byte_tokenizer(vocabulary: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, loaded once per worker process."""
    if vocabulary not in _loaded:
        _loaded[vocabulary] = ByteTokenizer(vocabulary)
    return _loaded[vocabulary]
