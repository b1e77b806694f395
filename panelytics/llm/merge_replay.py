"""Applies the merges of a byte-level BPE vocabulary to a batch of words.

All words are concatenated into one linked list of tokens. An inverted index maps each merge to the
positions of its token pair. Merges are applied in rank order; each one updates only its own
positions and indexes the new pairs formed with adjacent tokens.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelytics.llm.batches import to_list_array, iter_batch_slices, spans
from panelytics.llm.words import SPLIT_PATTERN, PreTokenizer

_SENTINEL = -1
_BYTES_PER_BATCH = 1 << 19


class Vocabulary:
    """A ranked BPE vocabulary. Two tokens merge if their concatenation is a token, at its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.splitter = PreTokenizer(pattern)
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _SENTINEL)]
        ).T.copy()

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local `.tiktoken` file, where each line is a base64 token, a space and a rank."""
        entries = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = np.asarray(left, np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _SENTINEL)


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word's bytes as token ids. A word in the vocabulary maps directly to its id."""
    token_ids = pc.index_in(words, vocabulary.tokens)
    is_token = np.array(token_ids.is_valid())
    oov_words = words.filter(~is_token)
    encoded = [to_list_array(token_ids.drop_null(), np.ones(is_token.sum(), int))]
    for batch_slice in iter_batch_slices(
        pc.binary_length(oov_words).to_numpy(), _BYTES_PER_BATCH
    ):
        encoded.append(_MergeState(oov_words[batch_slice], vocabulary).run())
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(~is_token, kind="stable"))
    )


class _MergeState:
    """BPE state for a batch. Word separators and positions consumed by a merge hold token -1."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        lengths = pc.binary_length(words).to_numpy()
        self.vocabulary = vocabulary
        self.starts = np.cumsum(lengths + 1) - lengths
        size = self.starts[-1] + lengths[-1] + 1
        positions = spans(self.starts, lengths)
        word_bytes = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        self.token = np.full(size, _SENTINEL, np.int32)
        self.token[positions] = vocabulary.byte_ranks[word_bytes]
        self.before = np.arange(-1, size - 1, dtype=np.int32)
        self.after = np.arange(1, size + 1, dtype=np.int32)
        # Rank of the pending merge at each position; index entries with another rank are stale.
        self.awaited = np.full(size, _SENTINEL, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._index_pairs(positions.astype(np.int32))

    def run(self) -> pa.ListArray:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.awaited[positions] == rank])
            if len(positions):
                self._merge(self._applicable(positions, rank), rank)
        is_token = self.token != _SENTINEL
        return to_list_array(
            self.token[is_token], np.add.reduceat(is_token, self.starts, dtype=np.int32)
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Add the pairs starting at `positions` to the inverted index, keyed by merge rank."""
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        self.awaited[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        offsets = [
            *np.flatnonzero(np.diff(ranks, prepend=_SENTINEL)).tolist(),
            len(ranks),
        ]
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[start:stop])

    def _applicable(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that can merge in one step, preserving left-to-right semantics."""
        is_first = (
            np.diff(np.searchsorted(self.starts, positions, "right"), prepend=0) != 0
        )
        if is_first.all():
            return positions
        if self._enables_earlier_merge(positions, rank):
            self._index_pairs(positions[~is_first])
            return positions[is_first]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        idx = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, idx))
        return positions[(idx - run_start) % 2 == 0]

    def _enables_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        """Check if the new token enables a lower-rank merge, which must run first in its word."""
        lefts = np.append(self.token[self.before[positions]], rank)
        rights = self.token[self.after[self.after[positions]]]
        ranks = np.append(
            self.vocabulary.merged(lefts, rank), self.vocabulary.merged(rank, rights)
        )
        return bool(((ranks != _SENTINEL) & (ranks < rank)).any())

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        consumed = self.after[positions]
        successors = self.after[consumed]
        self.token[positions] = rank
        self.token[consumed] = self.awaited[consumed] = _SENTINEL
        self.after[positions] = successors
        self.before[successors] = positions
        predecessors = self.before[positions]
        is_unmerged = np.append(True, predecessors[1:] != positions[:-1])
        self._index_pairs(np.append(positions, predecessors[is_unmerged]))
