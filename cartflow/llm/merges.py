"""SentencePiece BPE encoding with seeded dropout, vectorized over a batch of texts with NumPy.

Every pair of adjacent symbols that forms a piece is a candidate in a priority queue. The highest-scoring candidate is
merged, leftmost first on ties, and the new symbol's pairs are enqueued. With dropout (Provilkov et al., "BPE-Dropout",
ACL 2020) a candidate is skipped if a hash of its text's key, its position and its piece falls below the dropout rate.
Skipping only changes token boundaries, so every segmentation decodes to the same text.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A queue entry packs the piece's rank in the high bits and its position in the low bits, so the smallest merges first.
_POSITION_BITS = 32
_POSITION = 2**_POSITION_BITS - 1
_NO_CANDIDATE = 2**63 - 1
_LOW_64 = 2**64 - 1


def is_skipped(
    key: np.ndarray | int,
    position: np.ndarray | int,
    piece_id: np.ndarray | int,
    rate: float,
):
    """Return whether dropout skips a candidate. Accepts Python ints or uint64 arrays; uses SplitMix64's constants."""
    hashed = (
        key + ((piece_id << _POSITION_BITS) + position) * 0x9E3779B97F4A7C15
    ) & _LOW_64
    hashed = ((hashed ^ (hashed >> 30)) * 0xBF58476D1CE4E5B9) & _LOW_64
    hashed = ((hashed ^ (hashed >> 27)) * 0x94D049BB133111EB) & _LOW_64
    return (hashed >> 32) < int(rate * 2**32)


class Vocabulary:
    """Lookup tables for a BPE model with ``size`` ids, built from each piece's id and score and each byte's id."""

    def __init__(
        self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int], size: int
    ):
        ids = {text: piece_id for text, (piece_id, _) in pieces.items()}
        self.size = size
        self.byte_ids = np.array(byte_ids)

        bytes_by_id = {piece_id: text.encode() for text, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(size + 1)],
            pa.large_binary(),
        )

        ids_by_code_point = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        self.character_ids = np.full(max(ids_by_code_point) + 2, -1, np.int32)
        self.character_ids[list(ids_by_code_point)] = list(ids_by_code_point.values())

        self.ranks = np.zeros(size, np.int64)
        self.ranks[list(ids.values())] = np.unique(
            [-score for _, score in pieces.values()], return_inverse=True
        )[1]

        # Character pairs that are adjacent in some piece map to -1, unless the pair is itself a piece.
        bigrams = {
            (left, right): -1 for text in ids for left, right in zip(text, text[1:])
        }
        splits = {
            (text[:i], text[i:]): piece_id
            for text, piece_id in ids.items()
            for i in range(1, len(text))
        }
        self.merges = {
            self.pair(ids[left], ids[right]): piece_id
            for (left, right), piece_id in (bigrams | splits).items()
            if left in ids and right in ids
        }
        self.pairs, self.results = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), -1]
        )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self.size + 1) + right

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token ids. As in SentencePiece, non-empty texts get a leading space."""
        return _MergeQueue(
            self,
            [f" {text}" if text else "" for text in texts],
            keys.view(np.uint64),
            dropout,
        ).run()

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Ids with no text are skipped, and invalid UTF-8 becomes U+FFFD."""
        piece_ids = ids.values.fill_null(-1).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((piece_ids >= 0) & (piece_ids < self.size), piece_ids, self.size)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, piece_bytes),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def first_symbols(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per character, with byte fallback) and the offsets of the texts."""
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = self.character_ids.take(code_points, mode="clip")
        offsets = np.cumsum([0, *map(len, texts)])

        unknown_indices = np.flatnonzero(symbols < 0)
        utf8_bytes = np.frombuffer(
            code_points[unknown_indices].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        is_lead_byte = (utf8_bytes & 0xC0) != 0x80
        symbols[unknown_indices] = self.byte_ids[utf8_bytes[is_lead_byte]]
        continuation_indices = unknown_indices[
            np.cumsum(is_lead_byte)[~is_lead_byte] - 1
        ]
        symbols = np.insert(
            symbols, continuation_indices + 1, self.byte_ids[utf8_bytes[~is_lead_byte]]
        )
        return symbols, offsets + np.searchsorted(continuation_indices, offsets)


class _MergeQueue:
    """Merge state for a batch: one linked list of symbols, with a non-mergeable sentinel before and after each text.

    No merge can span two characters that are never adjacent in a piece, so the segments between such boundaries (mostly
    words) are independent. Each vectorized round merges every segment's best candidate; a heap finishes the last few.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: Sequence[str],
        keys: np.ndarray,
        dropout: float,
    ):
        symbols, offsets = vocabulary.first_symbols(texts)
        self.vocabulary = vocabulary
        self.keys = keys
        self.dropout = dropout
        self.symbols = np.insert(symbols, offsets, vocabulary.size).astype(np.int64)
        self.marks = offsets + np.arange(len(offsets))
        self.text_at = np.repeat(np.arange(len(texts)), np.diff(self.marks))
        self.next, self.previous = np.arange(1, len(self.symbols) + 1), np.arange(
            -1, len(self.symbols) - 1
        )
        self.entries, self.merged = np.full(
            len(self.symbols), _NO_CANDIDATE
        ), np.empty_like(self.symbols)

    def run(self) -> pa.ListArray:
        pair_indices = self.vocabulary.pairs.get_indexer(
            self.vocabulary.pair(self.symbols[:-1], self.symbols[1:])
        )
        self._offer(np.arange(len(pair_indices)), pair_indices)
        segment_starts = np.flatnonzero(pair_indices < 0) + 1
        # Each round scans all entries, so it is only worthwhile while it performs many merges.
        while len(segment_starts) > 8 + len(self.symbols) // 16_384:
            best_entries = np.minimum.reduceat(self.entries, segment_starts)
            active = np.flatnonzero(best_entries != _NO_CANDIDATE)
            segment_starts = segment_starts[active]
            changed = np.concatenate(self._merge(best_entries[active] & _POSITION))
            pair_keys = self.vocabulary.pair(
                self.symbols[changed], self.symbols[self.next[changed]]
            )
            self._offer(changed, self.vocabulary.pairs.get_indexer(pair_keys))
        self._finish_one_by_one()

        self.symbols[self.marks] = -1
        token_positions = np.flatnonzero(self.symbols >= 0)
        offsets = np.searchsorted(token_positions, self.marks)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.symbols[token_positions].astype(np.int32)
        )

    def _merge(self, left: np.ndarray | int) -> tuple:
        """Merge the candidates at the given positions and return the positions whose pairs changed."""
        right = self.next[left]
        after = self.next[right]
        self.symbols[left], self.symbols[right] = self.merged[left], -1
        self.next[left], self.previous[after] = after, left
        before = self.previous[left]
        self.entries[before] = self.entries[left] = self.entries[right] = _NO_CANDIDATE
        return before, left

    def _offer(self, positions: np.ndarray, pair_indices: np.ndarray) -> None:
        """Enqueue the pairs that form a piece and are not skipped by dropout."""
        piece_ids = self.vocabulary.results[pair_indices]
        valid = np.flatnonzero(piece_ids >= 0)
        positions = positions[valid]
        piece_ids = piece_ids[valid]
        text_indices = self.text_at[positions]
        offsets = positions - self.marks[text_indices] - 1
        skipped = is_skipped(
            self.keys[text_indices],
            offsets.view(np.uint64),
            piece_ids.view(np.uint64),
            self.dropout,
        )
        self.merged[positions] = piece_ids
        self.entries[positions] = (
            self.vocabulary.ranks[piece_ids] << _POSITION_BITS | positions
        )
        self.entries[positions.compress(skipped)] = _NO_CANDIDATE

    def _finish_one_by_one(self) -> None:
        vocabulary = self.vocabulary
        heap = np.sort(self.entries[self.entries != _NO_CANDIDATE]).tolist()
        while heap:
            entry = heapq.heappop(heap)
            if self.entries.item(entry & _POSITION) != entry:
                continue
            for position in map(int, self._merge(entry & _POSITION)):
                pair_key = vocabulary.pair(
                    self.symbols.item(position),
                    self.symbols.item(self.next.item(position)),
                )
                piece_id = vocabulary.merges.get(pair_key, -1)
                text_index = self.text_at.item(position)
                offset = position - self.marks.item(text_index) - 1
                if piece_id >= 0 and not is_skipped(
                    self.keys.item(text_index), offset, piece_id, self.dropout
                ):
                    entry = vocabulary.ranks.item(piece_id) << _POSITION_BITS | position
                    self.merged[position], self.entries[position] = piece_id, entry
                    heapq.heappush(heap, entry)
