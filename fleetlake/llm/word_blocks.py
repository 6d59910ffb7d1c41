"""Documents as numbers of words, in blocks that each list their distinct words once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard

#: Characters of text whose distinct words are gathered together.
BLOCK_CHARS = 24_000_000

#: Columns of a block but for its words: number ``i`` stands for the i-th of them.
BLOCK = "block long, doc_ids array<long>, sizes array<int>, numbers array<binary>"


def packed(numbers: np.ndarray) -> list[bytes]:
    """Whole numbers below 2**32 in little space: their first, second, third and fourth bytes, each compressed."""
    zstd = zstandard.ZstdCompressor()
    return [zstd.compress(np.ascontiguousarray(b)) for b in numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def unpacked(parts: list[bytes]) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    zstd = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(zstd.decompress(p), np.uint8) for p in parts], axis=1).view("<u4").ravel().astype(np.int64)


class _Numbers(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word) -> int:
        self[word] = n = len(self)
        return n


def numbered(cut: Callable[[str], list], block_chars: int = BLOCK_CHARS) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of doc_id and text become blocks; ``cut`` gives a text's words in order."""

    def block(ids: list, parts: list, numbers: _Numbers) -> pd.DataFrame:
        name = int.from_bytes(os.urandom(8), "little") >> 1
        sizes = [len(p) for p in parts]
        return pd.DataFrame({"block": [name], "doc_ids": [ids], "sizes": [sizes], "numbers": [packed(np.concatenate(parts))], "words": [list(numbers)]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, parts, numbers, chars = [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids.append(doc_id)
                parts.append(np.array([numbers[w] for w in cut(text)] if text else [], np.int32))
                chars += len(text or "")
                if chars >= block_chars:
                    yield block(ids, parts, numbers)
                    ids, parts, numbers, chars = [], [], _Numbers(), 0
        if ids:
            yield block(ids, parts, numbers)

    return blocks
