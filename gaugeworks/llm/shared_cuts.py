"""Align two tokenizations of the same bytes by divide and conquer on their shared token boundaries.

A tokenization is given by its *bounds*: each token's starting byte offset, plus the end of the last token. An interval
is a range of A tokens and a range of B tokens covering the same bytes. It is split recursively at the shared boundary
nearest its midpoint until no interior shared boundary remains. All intervals at the same recursion depth are split in
one vectorized step, so a batch of texts takes a logarithmic number of array operations.
"""

import numpy as np

from gaugeworks.llm.words import ragged_indices


def _find_central_boundaries(
    a_bounds: np.ndarray, b_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Find the shared boundary nearest the midpoint of each range of two or more A tokens.

    Return the indices of the A and B tokens that start there, or zeros if there is none. A's boundaries are probed
    outwards from the midpoint in exponentially growing batches, and each is looked up in B by binary search.
    """
    splits = np.zeros((2, len(starts)), np.int64)
    midpoints = (starts + ends) >> 1
    n_interior = ends - starts - 1
    pending = range_ids = np.arange(len(starts))
    probes, n_probed = midpoints, 1
    while len(pending):
        offsets = a_bounds[probes]
        b_idx = np.searchsorted(b_bounds, offsets)
        hits = np.flatnonzero(b_bounds[b_idx] == offsets)
        nearest = hits[np.diff(range_ids[hits], prepend=-1) > 0]
        resolved = range_ids[nearest]
        splits[0][resolved], splits[1][resolved] = probes[nearest], b_idx[nearest]

        pending = pending[(splits[0][pending] == 0) & (n_interior[pending] > n_probed)]
        pending_idx, steps = ragged_indices(
            np.minimum(n_interior[pending] - n_probed, 2 * n_probed)
        )
        range_ids = pending[pending_idx]
        steps = steps + n_probed
        probes = midpoints[range_ids] + np.where(
            steps & 1, (steps + 1) >> 1, -(steps >> 1)
        )
        n_probed = 3 * n_probed
    return splits


def leaf_groups(
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
    a_text_bounds: np.ndarray,
    b_text_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the alignment group boundaries as A and B token indices, given the token boundaries of each text."""
    a_is_split = np.zeros(len(a_bounds), bool)
    b_is_split = np.zeros(len(b_bounds), bool)
    a_is_split[a_text_bounds] = b_is_split[b_text_bounds] = True
    text_bounds = np.stack([a_text_bounds, b_text_bounds])
    starts, ends = text_bounds[:, :-1], text_bounds[:, 1:]
    while starts.size:
        splittable = (ends - starts > 1).all(axis=0)
        starts, ends = starts.compress(splittable, axis=1), ends.compress(
            splittable, axis=1
        )
        splits = _find_central_boundaries(a_bounds, b_bounds, starts[0], ends[0])
        starts, splits, ends = (
            arr.compress(splits[0] > 0, axis=1) for arr in (starts, splits, ends)
        )
        a_is_split[splits[0]] = b_is_split[splits[1]] = True
        # Keep the halves in text order for CPU cache locality in the next round of binary searches.
        starts, ends = np.dstack([starts, splits]).reshape(2, -1), np.dstack(
            [splits, ends]
        ).reshape(2, -1)
    return np.flatnonzero(a_is_split), np.flatnonzero(b_is_split)


def overlapping_tokens(
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
    a_groups: np.ndarray,
    b_groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of every token pair whose byte ranges overlap.

    The first tokens of a group always overlap, and every other token starts inside a token of the other tokenization.
    """
    a_inner = np.delete(np.arange(len(a_bounds)), a_groups)
    b_inner = np.delete(np.arange(len(b_bounds)), b_groups)
    a_next = np.searchsorted(a_bounds, b_bounds[b_inner])
    b_next = np.searchsorted(b_bounds, a_bounds[a_inner])
    return (
        np.r_[a_groups[:-1], a_inner, a_next - 1],
        np.r_[b_groups[:-1], b_next - 1, b_inner],
    )
