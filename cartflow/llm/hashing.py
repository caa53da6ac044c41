"""Word and n-gram hashing in NumPy. Hashes are deterministic across processes."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

_WHITESPACE_PATTERN = re.compile(rb"\s")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_text(text: bytes, overlap: int, chunk_size: int = 2**18) -> Iterator[bytes]:
    """Split text into chunks of about ``chunk_size`` bytes, each overlapping the previous one by ``overlap`` words."""
    overlap_words, start = [], 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        chunk = b" ".join([*overlap_words, text[start:end]])
        yield chunk
        overlap_words = chunk.rsplit(None, overlap)[-overlap:] if overlap else []
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """Split text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(tokens: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return an array of 64-bit n-gram hashes for each n from 1 to ``max_n``."""
    hashes_by_length = [tokens * _HASH_MULTIPLIER]
    for length in range(1, max_n):
        prefix_hashes = hashes_by_length[-1][:-1]
        hashes_by_length.append(
            ((prefix_hashes ^ (prefix_hashes >> 29)) + tokens[length:])
            * _HASH_MULTIPLIER
        )
    return hashes_by_length


def distinct(arrays: Iterable[np.ndarray], dtype: type) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    values = np.sort(np.concatenate([np.empty(0, dtype), *arrays]))
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values.compress(is_first)
