"""Token ids of whole texts with a tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: A full stop or comma that closes a word; it is a word of its own to the tokenizer too. Only letters that never turn into
#: a letter and a mark count here, so not the dotted capital I. Each pattern begins with its mark, so that the search skips all else.
FULL_STOP, COMMA = (re.compile(rf"{mark}(?=\s)(?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ωА-я]{mark})") for mark in (r"\.", ","))


class LetterBytes(dict):
    """The tokenizer's stand-ins for the bytes of each letter, looked up when a letter first occurs."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return self[letter]


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that drops case and white space, so that a text's ids are those of its words in a row.

    Each distinct word goes once through the tokenizer's own steps (normalise, pre-tokenise, model), and its ids
    are kept here as bytes; that is many times faster than to encode whole texts. The kept words are dropped when there are over ``limit``.
    """

    def __init__(self, path: str, limit: int = 800_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if whole("A, b.") != [i for w in ("a", ",", "b", ".") for i in whole(w)]:
            raise ValueError(f"{path} keeps case or white space; its texts cannot be encoded word by word")
        self.model, self.limit, self.letters = self.tokenizer.model, limit, LetterBytes(self.tokenizer)
        # Special tokens stay whole, and the tokenizer does not see these control characters as white space, but Python does.
        special = sorted(map(str, self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *map(re.escape, special)]), re.IGNORECASE)

    def __missing__(self, word: str) -> bytes:
        # Small Latin letters pass the first two steps as they are.
        if word.isalpha() and word.islower() and max(word) < "\u0370":
            pieces = [word.translate(self.letters)]
        else:
            pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]
        ids = np.array([t.id for p in pieces for t in self.model.tokenize(p)], "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit little-endian integers."""
        text = text or ""
        if self.whole.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > self.limit:
            self.clear()
        # Lower case first merges words, where this equals the tokenizer's order: compose, then lower each letter by itself.
        low = text.lower()
        if text.isascii() or ("Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)):
            text = low
        return b"".join(map(self.__getitem__, COMMA.sub(" ,", FULL_STOP.sub(" .", text)).split()))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file in a Python process."""
    return WordTokenizer(path)
