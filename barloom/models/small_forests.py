"""Fast path for `fit_forest` that builds identical trees for two classes, up to three features and few rows.

Each node evaluates a single feature, and each class count fits in one byte. Gini purity can therefore
be read from a lookup table, and the sort that finds a level's splits also orders the next level's samples.
"""

from collections.abc import Sequence

import numpy as np

from barloom.defaults import FOREST_TREES, SEED
from barloom.models.forest import (
    LEAF,
    Forest,
    bootstrap,
    split_threshold,
    feature_permutation,
    fit_forest,
    derive_child_seeds,
    take_unchecked,
    gini_purity,
    make_root_seeds,
)

_MAX_FEATURES = 3

# Each sample is bit-packed into one integer. From the low bits: weight (one byte per class), row, rank, node.
_CLASS_BITS, _ROW_BITS = 8, 13
_ROW_AT = 2 * _CLASS_BITS
_RANK_AT = _ROW_AT + _ROW_BITS
_NODE_AT = _RANK_AT + _ROW_BITS
_MAX_SET_ROWS = 2**_CLASS_BITS - 1
_MAX_ROWS = 2**_ROW_BITS - 1
_COUNTS = 2**_ROW_AT - 1


class SmallForestTrainer:
    """Trains binary classification forests, caching bootstrap samples by training set size."""

    def __init__(self) -> None:
        self.purity = gini_purity(_unpack_class_counts(np.arange(_COUNTS + 1)))
        self.luck = make_root_seeds(FOREST_TREES, SEED)
        self.roots: dict[int, tuple[np.ndarray, ...]] = {}

    def grow(self, x: np.ndarray, y: np.ndarray, set_sizes: Sequence[int]) -> Forest:
        """Fit one forest per consecutive block of `set_sizes` rows. Larger inputs fall back to `fit_forest`."""
        if (
            x.shape[1] > _MAX_FEATURES
            or len(x) > _MAX_ROWS
            or max(set_sizes) > _MAX_SET_ROWS
        ):
            return fit_forest(x, y, n_classes=2, set_sizes=set_sizes)
        ranks = sum(
            np.searchsorted(np.sort(values), values) << i * _ROW_BITS
            for i, values in enumerate(x.T)
        )
        samples, size, totals = self._roots(y, set_sizes)
        forest_ids = np.arange(len(set_sizes)).repeat(FOREST_TREES)
        seeds = np.tile(self.luck, len(set_sizes))
        levels, n_nodes = [], 0
        while len(totals):
            counts = _unpack_class_counts(totals)
            n_nodes = n_nodes + len(totals)
            feature = np.full(len(totals), LEAF)
            threshold = np.zeros(len(totals))
            left = np.zeros_like(totals)
            feature_order = feature_permutation(SEED, len(levels), x.shape[1])
            levels.append((feature, threshold, left, counts.astype(float), forest_ids))
            is_impure = counts.all(axis=0)
            if not (node_idx := np.flatnonzero(is_impure)).size:
                break
            samples, size, totals = (
                take_unchecked(samples, is_impure.repeat(size).nonzero()[0]),
                size[node_idx],
                totals[node_idx],
            )
            split_feature, samples = _sort_by_split_feature(
                samples, size, ranks, feature_order, seeds[node_idx]
            )
            can_split, split_idx, left_size, left_totals = self._best_cuts(
                samples, size, totals
            )

            node_idx, split_feature = node_idx[can_split], split_feature[can_split]
            lower, upper = (
                x[samples[idx] >> _ROW_AT & _MAX_ROWS, split_feature]
                for idx in (split_idx, split_idx + 1)
            )
            feature[node_idx], threshold[node_idx] = split_feature, split_threshold(
                lower, upper
            )
            left[node_idx] = n_nodes + 2 * np.arange(len(node_idx))
            samples = samples if can_split.all() else samples[can_split.repeat(size)]
            size = _interleave_child_counts(left_size, size[can_split])
            totals = _interleave_child_counts(left_totals, totals[can_split])
            forest_ids = forest_ids[node_idx].repeat(2)
            seeds = derive_child_seeds(seeds[node_idx])
        return Forest(FOREST_TREES, *map(np.hstack, zip(*levels)))

    def _roots(self, y: np.ndarray, set_sizes: Sequence[int]) -> list[np.ndarray]:
        """Return the concatenated samples of all trees, plus each tree's sample count and packed class counts."""
        parts, row_offset = [], 0
        class_increment = 1 << y.astype(np.int64) * _CLASS_BITS
        for n_rows in set_sizes:
            if n_rows not in self.roots:
                tree_ids, row_idx, weights = bootstrap([n_rows], FOREST_TREES, SEED)
                self.roots[n_rows] = (
                    np.searchsorted(tree_ids, np.arange(FOREST_TREES + 1)),
                    row_idx,
                    weights,
                )
            bounds, row_idx, weights = self.roots[n_rows]
            row_idx = row_idx + row_offset
            row_offset = row_offset + n_rows
            counts = weights * class_increment[row_idx]
            totals = np.add.reduceat(np.append(counts, 0), bounds[:-1])
            parts.append(
                (row_idx << _ROW_AT | counts, bounds[1:] - bounds[:-1], totals)
            )
        return list(map(np.concatenate, zip(*parts)))

    def _best_cuts(
        self, samples: np.ndarray, size: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of splittable nodes, plus each left child's last sample index, size and class counts."""
        last_idx = size.cumsum() - 1
        first_idx = last_idx - size + 1
        left_counts = samples & _COUNTS
        left_counts[first_idx[1:]] -= totals[:-1]
        node_ids = samples >> _NODE_AT
        left_counts = left_counts.cumsum()
        purity = take_unchecked(self.purity, left_counts)
        purity += take_unchecked(
            self.purity, take_unchecked(totals, node_ids) - left_counts
        )
        sort_keys = samples >> _RANK_AT
        purity[:-1] *= sort_keys[1:] != sort_keys[:-1]
        purity[last_idx] = 0
        best_purity = np.zeros(len(size), np.int64)
        # Non-negative floats sort in the same order as their int64 bit patterns, which are faster to compare.
        purity = purity.view(np.int64)
        np.maximum.at(best_purity, node_ids, purity)
        best_idx = np.flatnonzero(purity == take_unchecked(best_purity, node_ids))
        np.minimum.at(last_idx, node_ids[best_idx], best_idx)
        can_split = best_purity > 0
        split_idx = last_idx[can_split]
        return (
            can_split,
            split_idx,
            split_idx - first_idx[can_split] + 1,
            left_counts[split_idx],
        )


def _sort_by_split_feature(
    samples: np.ndarray,
    size: np.ndarray,
    ranks: np.ndarray,
    feature_order: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first non-constant feature drawn for each node, and the node's samples sorted by it."""
    node_ids = np.arange(len(size)).repeat(size)
    n_features = len(feature_order)
    samples &= (1 << _RANK_AT) - 1
    ranks = take_unchecked(ranks, samples >> _ROW_AT)
    first_idx = size.cumsum() - size
    changed_bits = ranks[1:] ^ ranks[:-1]
    changed_bits[first_idx[1:] - 1] = 0
    changed_bits = np.bitwise_or.reduceat(changed_bits, first_idx)
    draw_idx = (seeds >> 33).astype(int) % n_features
    feature_order = np.tile(feature_order, 2)
    for _ in range(n_features - 1):
        draw_idx += (
            changed_bits & (_MAX_ROWS << feature_order * _ROW_BITS)[draw_idx]
        ) == 0
    split_feature = feature_order[draw_idx]
    ranks >>= take_unchecked(split_feature * _ROW_BITS, node_ids)
    ranks &= _MAX_ROWS
    ranks |= node_ids << _ROW_BITS
    ranks <<= _RANK_AT
    samples |= ranks
    samples.sort()
    return split_feature, samples


def _unpack_class_counts(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed & _MAX_SET_ROWS, packed >> _CLASS_BITS])


def _interleave_child_counts(left: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return np.column_stack([left, parent - left]).ravel()
