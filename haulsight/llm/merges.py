"""Vectorized byte-pair encoding (BPE) merges over batches of words, using contiguous rank arrays."""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

SHORT_WORD_BYTES = 128
NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's merge rules as (left id, right id, merged id), highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.uint32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get index -1, which wraps to `NO_MERGE` as a uint32."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Apply merges to the words in `symbols`, yielding word indices and a token matrix with one row per word.

        Words with the same token count share a matrix, with a parallel matrix of merge ranks for their token
        boundaries. Each step merges the lowest-ranked pair in every row and recomputes the two adjacent ranks.
        The rows are then one token shorter, so they are batched with the words of that length.
        """
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            yield np.array([word]), self._merge_long(
                symbols[starts[word] : starts[word] + lengths[word]]
            )[None]

        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.uint32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full((len(new_words), width + 1), NO_MERGE, np.uint32)
            new_ranks[:, 1:-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            words, tokens, ranks = map(
                np.concatenate,
                ((words, new_words), (tokens, new_tokens), (ranks, new_ranks)),
            )

            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(words)), merge_positions] == NO_MERGE
            yield words[done], tokens[done]
            words = words[~done]
            tokens, ranks = self._delete_boundaries(
                tokens[~done], ranks[~done], merge_positions[~done]
            )

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the token pair at each row's boundary in `positions`. Boundary i precedes token i."""
        n_rows, width = tokens.shape
        rows = np.arange(n_rows)
        tokens[rows, positions - 1] = self._merged[ranks[rows, positions]]
        keep_mask = np.ones(ranks.shape, bool)
        keep_mask[rows, positions] = False
        tokens = tokens[keep_mask[:, :-1]].reshape(n_rows, width - 1)
        ranks = ranks[keep_mask].reshape(n_rows, width)
        for boundary in (positions - 1, positions):
            inner_rows = np.flatnonzero((boundary > 0) & (boundary < width - 1))
            cols = boundary[inner_rows]
            ranks[inner_rows, cols] = self._ranks(
                tokens[inner_rows, cols - 1], tokens[inner_rows, cols]
            )
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word in the same order as `merge`, using a heap to avoid quadratic scanning."""
        tokens, size = symbols.tolist(), len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        ranks = [NO_MERGE, *self._ranks(symbols[:-1], symbols[1:]).tolist()]
        heap = sorted(
            (rank, boundary) for boundary, rank in enumerate(ranks) if rank != NO_MERGE
        )
        while heap:
            rank, right = heapq.heappop(heap)
            if ranks[right] != rank:
                continue
            left = prev_index[right]
            successor = next_index[right]
            tokens[left], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                None,
                NO_MERGE,
            )
            next_index[left], prev_index[successor] = successor, left
            for boundary in (left, successor):
                if 0 < boundary < size:
                    pair = tokens[prev_index[boundary]] << 32 | tokens[boundary]
                    ranks[boundary] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else NO_MERGE
                    )
                    if ranks[boundary] != NO_MERGE:
                        heapq.heappush(heap, (ranks[boundary], boundary))
        return np.array([token for token in tokens if token is not None], np.uint32)
