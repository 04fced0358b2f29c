"""Exact top-k dot products over a block-max inverted index (Ding and Suel, "Faster top-k document retrieval")."""

from collections.abc import Sequence

import numpy as np

# Unique term IDs in ascending order, and a positive weight for each.
SparseVector = tuple[np.ndarray, np.ndarray]

_DECIMALS, _SUMMATION_ERROR = 12, 1e-14


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of vectors and stores each term's maximum weight per block.

    The maxima give an upper bound on the score of any vector in a block. A search scans blocks in descending order of
    that bound, in batches of increasing size, and prunes blocks that cannot beat the current k-th best vector.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ):
        # Cluster vectors by their highest-weighted term to keep the upper bounds of other blocks low.
        top_terms = {
            i: terms[weights.argmax()]
            for i, (terms, weights) in enumerate(vectors)
            if len(terms)
        }
        self._owners = np.array(sorted(top_terms, key=top_terms.get), np.int64)
        self._block_size = block_size
        self.n_blocks = -(-len(top_terms) // block_size)
        self._first_owners = np.minimum.reduceat(
            self._owners, np.arange(self.n_blocks) * block_size
        )
        self.blocks_opened = 0

        sorted_vectors = [vectors[vector_id] for vector_id in self._owners]
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector[0] for vector in sorted_vectors)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vector[1] for vector in sorted_vectors)]
        )
        positions = np.repeat(
            np.arange(len(sorted_vectors)),
            [len(vector[0]) for vector in sorted_vectors],
        )
        term_block_ids = terms * self.n_blocks + positions // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self._places = (positions % block_size)[order].astype(np.int32)
        self._weights = weights[order]
        self._starts = np.searchsorted(
            term_block_ids[order], np.arange(n_terms * self.n_blocks + 1)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of the top `k` vectors sharing a term with `query`. Ties go to the lower index."""
        terms, weights = query
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(terms):
            return top_ids, scores
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        batch_size = 1
        while len(pending):
            positions, batch_scores = self._score(pending[:batch_size], terms, weights)
            is_candidate = batch_scores >= (scores[-1] if len(top_ids) == k else 0)
            top_ids = np.concatenate([top_ids, self._owners[positions[is_candidate]]])
            scores = np.concatenate([scores, batch_scores[is_candidate]])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                max_scores = (upper_bounds[pending] + _SUMMATION_ERROR).round(_DECIMALS)
                wins_tie = (max_scores == scores[-1]) & (
                    self._first_owners[pending] < top_ids[-1]
                )
                pending = pending[(max_scores > scores[-1]) | wins_tie]
        return top_ids, scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index positions and scores of the vectors in `blocks` that contain any of the terms."""
        self.blocks_opened += len(blocks)
        term_block_ids = (terms * self.n_blocks + blocks[:, None]).ravel()
        ends = self._starts[term_block_ids + 1]
        lengths = ends - self._starts[term_block_ids]
        postings = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        products = self._weights[postings] * np.repeat(
            np.tile(weights, len(blocks)), lengths
        )
        bins = self._places[postings] + np.repeat(
            np.arange(len(term_block_ids)) // len(terms) * self._block_size, lengths
        )
        scores = np.bincount(bins, products)
        block_indices, offsets = np.divmod(np.flatnonzero(scores), self._block_size)
        return blocks[block_indices] * self._block_size + offsets, scores[
            scores > 0
        ].round(_DECIMALS)
