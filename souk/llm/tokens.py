"""Token ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import string

import numpy as np
import regex
from tokenizers import Tokenizer

# What the vocabulary's own pre-tokenizer cuts a normalised text into. The
# second form is for plain ASCII, where bytes are letters.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
_PIECES = regex.compile(PIECES)

# ASCII characters that are neither letters, digits nor white space.
_MARKS = string.punctuation.encode()

# Scripts up to here are cut by PIECES exactly as by the tokenizer's own
# expressions; words with other characters go through the whole tokenizer.
_LAST_PLAIN = "ɏ"

# Distinct words remembered at a time, so memory stays bounded.
REMEMBERED = 1_000_000


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer(dict):
    """Encodes texts with a lower-casing vocabulary that never joins words over white space.

    Gives the same ids as the whole tokenizer, but looks up each distinct word
    once: the words met so far are the keys. Ids are little-endian unsigned
    32-bit numbers.
    """

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_file(vocabulary)
        self.model = self.whole.model
        special = [re.escape(t.content.encode()) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or rb"(?!)").search
        self.letters = _byte_letters()
        self.packed = [i.to_bytes(4, "little") for i in range(self.whole.get_vocab_size())]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, as packed numbers."""
        words = (text if b"|" in text else text.lower()).split()
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._word(word)
        return ids

    def _word(self, word: bytes) -> bytes:
        if self.special(word):
            return self._whole(word)
        body = word.rstrip(_MARKS)
        if body and body != word and body[-1:].isalnum():
            return self[body] + self[word[len(body):]]
        if word.isalpha():
            return self._piece(word.decode().lower())
        if word.isascii():
            if min(word) < 32 or max(word) == 127:
                return self._whole(word)
            return b"".join([self._piece(p.decode()) for p in _ASCII_PIECES.findall(word.lower())])
        text = word.decode()
        # A letter may turn into a letter and a mark of its own in lower case, which belongs with what follows.
        if body != word and body and text[len(body.decode()) - 1].lower().isalpha():
            return self[body] + self[word[len(body):]]
        if max(text) <= _LAST_PLAIN and text.isalpha() and (lower := text.lower()).isalpha():
            return self._piece(lower)
        if max(text) > _LAST_PLAIN or min(text) < " " or any("\x7f" <= c <= "\xa0" for c in text):
            return self._whole(word)
        return b"".join([self._piece(p) for p in _PIECES.findall(text.lower())])

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.model.tokenize(letters)])

    def _whole(self, word: bytes) -> bytes:
        return np.array(self.whole.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per worker process."""
    if vocabulary not in _loaded:
        _loaded[vocabulary] = WordTokenizer(vocabulary)
    return _loaded[vocabulary]
