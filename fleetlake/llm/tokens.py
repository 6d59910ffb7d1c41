"""Byte-level BPE over public vocabulary files, with each distinct word encoded once."""

from __future__ import annotations

import base64
import json
import re

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How a text is split before merging; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

#: A single space between two other characters always starts a new split, so words can be cut there.
_LOOSE = re.compile(r" \s|\s |^ | $")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabularies stored as JSON text.

    Printable Latin-1 characters stand for themselves; the other bytes are numbered
    from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (base64 and id per line) or a tokenizer's JSON file."""
    if content.lstrip()[:1] == b"{":
        found = json.loads(content)
        special = {t["content"] for t in found.get("added_tokens", [])}
        byte = _printable_bytes()
        return {bytes(byte[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def split_words(text: str) -> list[str]:
    """Cut a text at single spaces between other characters; each later word owns the space before it."""
    return _BETWEEN.split(text) if _LOOSE.search(text) else text.split(" ")


class _Words(dict):
    """Ids of a space and a word, as little-endian uint32 bytes."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class ByteBpe:
    """Encodes texts as ordinary text: strings of special tokens have no special meaning."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self._words = _Words(self._bpe.encode_ordinary)

    def ids(self, word: str) -> bytes:
        """Ids of one word, or of any text, as little-endian uint32 bytes."""
        return np.array(self._bpe.encode_ordinary(word), "<u4").tobytes()

    def whole(self, text: str) -> np.ndarray:
        """The text's ids as uint32 numbers, for texts whose words seldom come back."""
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian uint32 bytes."""
        if not text:
            return b""
        words = split_words(text)
        return self.ids(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))


_LOADED: dict[int, ByteBpe] = {}


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the data) to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def loaded(shared: Broadcast) -> ByteBpe:
    """The encoder for a shared vocabulary, built once per worker."""
    key = hash(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(shared.value)
    return _LOADED[key]
