"""Token ids and counts of whole texts, as the tokenizers library gives them for its JSON files.

The library's own encoder spends most of its time on bookkeeping. Both classes here merge with
tiktoken's core instead, under the vocabulary and the merges of the same file, and leave to the
library whatever they don't cover, such as special strings and rare scripts.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

MEMO_WORDS = 800_000
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _library(path: str) -> tuple[Tokenizer, dict]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        return tokenizer, json.load(file)


class TokenCounter:
    """Number of tokens of a text under a byte-level vocabulary; special strings count as one token."""

    def __init__(self, path: str):
        self.library, spec = _library(path)
        names = byte_names()
        self.special = [token["content"] for token in spec["added_tokens"]]
        ranks = {bytes(names[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("counts", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        return len(self.encoding.encode_ordinary(text))


class WordTokens(dict):
    """Token ids of words under a lower-case vocabulary with word ends, as little-endian 32-bit integers.

    Such a vocabulary drops white space, so a word has the same ids wherever it stands. Each is merged
    once and then looked up; the memo starts anew when it is full.
    """

    end = b"\xff"  # never part of UTF-8
    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    latin = regex.compile(r"[\x21-\x7e\xa1-ɏ]*")
    odd = regex.compile(r"[\x1c-\x1f\x85]|<\|")

    def __init__(self, path: str):
        super().__init__()
        self.library, spec = _library(path)
        names, vocabulary = byte_names(), spec["model"]["vocab"]
        ranks: dict[bytes, int] = {}
        self.ids: list[bytes] = []

        def add(token: str) -> None:
            whole = bytes(names[c] for c in token.removesuffix("</w>")) + self.end * token.endswith("</w>")
            if whole not in ranks:
                ranks[whole] = len(ranks)
                self.ids.append(vocabulary[token].to_bytes(4, "little"))

        # The end mark joins the last byte of a word before any other merge.
        for name in names:
            add(f"{name}</w>")
        for name in names:
            add(name)
        for merge in spec["model"]["merges"]:
            add("".join(merge if isinstance(merge, list) else merge.split(" ")))
        self.core = tiktoken.Encoding("words", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})._core_bpe

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        if self.latin.fullmatch(word):
            ids, merge, end = self.ids, self.core.encode_single_piece, self.end
            plain = word if word.isascii() else unicodedata.normalize("NFC", word)
            value = b"".join([ids[i] for piece in self.pieces.findall(plain.lower()) for i in merge(piece.encode() + end)])
        else:
            value = self.whole(word)
        self[word] = value
        return value

    def __call__(self, text: str) -> bytes:
        if self.odd.search(text):
            return self.whole(text)
        return b"".join([self[word] for word in text.split()])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
