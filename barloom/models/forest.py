"""Random forests for small training sets (Breiman, "Random Forests", 2001).

MLlib distributes a single model across the cluster. The screen instead needs one model per symbol,
with Spark distributing the symbols, so each task trains its own forests using bootstrap samples,
Gini splits, sqrt(n_features) candidate features per node, and no depth limit. All trees are grown
together, level by level, which keeps the work vectorized in NumPy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from barloom.defaults import FOREST_TREES, SEED

LEAF = -1

# Up to three class counts are packed into one integer, so a single cumulative sum covers them all.
_COUNT_BITS = 21
_DRAWS_AT_ONCE = 16
_STEPS_AT_ONCE = 4
# Number of (row, tree) pairs traversed per batch, sized to fit the CPU cache.
_WALKS_AT_ONCE = 2**14

# Below this many rows, a packed sample fits in 32 bits and a count in 16.
_MAX_COMPACT_ROWS = 4_096
# Number of (sample, feature draw) pairs sorted per batch, sized to fit the CPU cache.
_CELLS_AT_ONCE = 2**17
_COMMON = 2**32 - 1
_LABEL_BITS, _ANY_LABEL = 2, 3
# A tally is a bit-packed integer. From the low bits up: three class weights, then the sample count.
_TALLY_BITS = 16
_SIZE_AT = 3 * _TALLY_BITS


class Forest(NamedTuple):
    """Node arrays for one forest per training set, roots first. A right child's index is `left + 1`."""

    n_trees: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    owner: np.ndarray | None = None

    def probabilities(self, x: np.ndarray, owner: np.ndarray | int = 0) -> np.ndarray:
        """Predict each row's class probabilities, averaged over the trees of training set `owner`."""
        # Comparisons with NaN are false, so a leaf always routes to its right child, which is set to itself.
        is_internal = self.feature != LEAF
        values = x.ravel()
        threshold = np.where(is_internal, self.threshold, np.nan)
        right = np.where(is_internal, self.left + 1, np.arange(len(is_internal)))
        feature = self.feature.clip(0)
        row_offsets = np.tile(np.arange(len(x)) * x.shape[1], self.n_trees)
        node = (
            np.arange(self.n_trees)[:, None] + np.full(len(x), self.n_trees) * owner
        ).ravel()
        for start, end in pairwise([*range(0, len(node), _WALKS_AT_ONCE), len(node)]):
            active = np.arange(start, end)
            offset = row_offsets[start:end]
            current = node[start:end]
            while active.size:
                for _ in range(_STEPS_AT_ONCE):
                    current = take_unchecked(right, current) - (
                        take_unchecked(
                            values, offset + take_unchecked(feature, current)
                        )
                        <= take_unchecked(threshold, current)
                    )
                node[active] = current
                active, offset, current = _filter_arrays(
                    take_unchecked(is_internal, current), active, offset, current
                )
        return self.mean_shares(node.reshape(self.n_trees, len(x)))

    def mean_shares(self, leaves: np.ndarray) -> np.ndarray:
        """Average the class proportions over trees, given a (trees, rows) matrix of leaf indices."""
        proportions = take_unchecked(
            self.counts / self.counts.sum(axis=0), leaves, axis=1
        )
        # Use cumsum for a single row, which NumPy would otherwise sum in a different order than a batch.
        totals = (
            proportions.cumsum(axis=1)[:, -1]
            if leaves.shape[1] == 1
            else proportions.sum(axis=1)
        )
        return (totals / len(leaves)).T

    def impurity_decrease(self, n_features: int) -> np.ndarray:
        """Return the total decrease in weighted Gini impurity from each feature's splits."""
        purity = gini_purity(self.counts)
        internal = np.flatnonzero(self.feature != LEAF)
        gain = (
            purity[self.left[internal]]
            + purity[self.left[internal] + 1]
            - purity[internal]
        )
        return np.bincount(self.feature[internal], gain.clip(0), n_features).astype(
            float
        )

    def of(self, owner: int) -> "Forest":
        """Extract the forest of a single training set."""
        nodes = np.flatnonzero(self.owner == owner)
        left = np.searchsorted(nodes, self.left[nodes])
        return Forest(
            self.n_trees,
            self.feature[nodes],
            self.threshold[nodes],
            left,
            self.counts[:, nodes],
        )


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    n_classes: int,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
    set_sizes: Sequence[int] | None = None,
) -> Forest:
    """Fit fully grown trees to features `x` and labels `y`.

    If `set_sizes` is given, fit one forest per consecutive training set of those sizes. A set's
    forest does not depend on the other sets in the batch, because each node's random seed is
    derived from its parent's.
    """
    growth = Growth.start(y, n_classes, n_trees, seed, set_sizes)
    splitter = Splitter(x, growth)
    values = x.T.ravel()
    if splitter.compact is not None:
        return _grow_compact(growth, splitter)
    while growth.is_open:
        feature, threshold, *_ = splitter.best_splits(growth)
        value = values[(feature * len(x))[growth.node] + growth.row]
        growth.split(feature, threshold, ~(value <= threshold[growth.node]))
    return growth.forest()


def _grow_compact(growth: "Growth", splitter: "Splitter") -> Forest:
    """Grow the remaining levels, keeping the samples bit-packed and grouped by node.

    The best split gives the class counts of both children, and all left children are stored before
    all right children, so the samples never need to be recounted or re-sorted.
    """
    compact = splitter.compact
    draw_offsets = np.arange(splitter.n_draws)[:, None]
    nodes, samples, tallies = compact.packed(growth)
    while growth.is_open:
        feature_order = np.tile(
            feature_permutation(growth.seed, len(growth.levels), splitter.n_features), 2
        )
        first_draw = (growth.luck[nodes] >> 33).astype(int) % splitter.n_features
        size = tallies >> _SIZE_AT
        splits = compact.best_cuts(
            samples, tallies, take_unchecked(feature_order, first_draw + draw_offsets)
        )
        if (needs_redraw := splits.purity == 0).any():
            redraw_idx = np.flatnonzero(needs_redraw)
            redraw_samples = samples[needs_redraw.repeat(size)]
            node = np.arange(len(redraw_idx)).repeat(size[redraw_idx])
            row = compact.rows_of(redraw_samples)
            first_draw[redraw_idx] = splitter.first_varying(
                feature_order, first_draw[redraw_idx], node, row, splitter.n_draws
            )
            for field, redrawn in zip(
                splits,
                compact.best_cuts(
                    redraw_samples,
                    tallies[redraw_idx],
                    feature_order[first_draw[None, redraw_idx]],
                ),
            ):
                field[redraw_idx] = redrawn
        column = feature_order[first_draw + splits.step]
        has_split = splits.purity > 0

        feature = np.full(len(growth.luck), LEAF)
        threshold = np.zeros(len(growth.luck))
        split_nodes, split_columns, *ranks = _filter_arrays(
            has_split, nodes, column, splits.below, splits.above
        )
        feature[split_nodes], threshold[split_nodes] = split_columns, split_threshold(
            *splitter.sorted_values[split_columns, ranks]
        )
        children = (
            growth.finish(feature, threshold)[nodes] - growth.n_finished
        ) + np.arange(2)[:, None]
        child_tallies, level_tallies = np.stack(
            [splits.left, tallies - splits.left]
        ), np.zeros(len(growth.luck), np.int64)
        for child, child_tally in zip(children, child_tallies):
            np.put(level_tallies, *_filter_arrays(has_split, child, child_tally))
        growth.counts = np.array(
            _unpack_class_weights(level_tallies)[: growth.n_classes], float
        )

        has_class0, has_class1, has_class2 = (
            weight > 0 for weight in _unpack_class_weights(child_tallies)
        )
        is_impure = has_split & (
            has_class0 & has_class1 | has_class2 & (has_class0 | has_class1)
        )
        samples = compact.parted(samples, size, column, splits.below, is_impure)
        nodes, tallies = _filter_arrays(
            is_impure.ravel(), children.ravel(), child_tallies.ravel()
        )
    return growth.forest()


@dataclass
class Growth:
    """The state of a partially grown forest: the finished `levels` and the next level's open nodes.

    Each open node has a training set index (`owner`), a random seed (`luck`) and class `counts`.
    The samples of the impure open nodes are stored in the parallel arrays `node`, `row` and `weight`.
    """

    y: np.ndarray
    n_classes: int
    n_trees: int
    seed: int
    levels: list[tuple]
    owner: np.ndarray
    luck: np.ndarray
    counts: np.ndarray | None = None
    node: np.ndarray | None = None
    row: np.ndarray | None = None
    weight: np.ndarray | None = None

    @classmethod
    def start(
        cls,
        y: np.ndarray,
        n_classes: int,
        n_trees: int = FOREST_TREES,
        seed: int = SEED,
        set_sizes: Sequence[int] | None = None,
    ) -> "Growth":
        """Create the root nodes, each with its bootstrap sample."""
        node, row, weight = bootstrap(
            [len(y)] if set_sizes is None else set_sizes, n_trees, seed
        )
        owner, tree = np.divmod(np.arange(node[-1] + 1), n_trees)
        root_seeds = make_root_seeds(n_trees, seed)[tree]
        growth = cls(y, n_classes, n_trees, seed, [], owner, root_seeds)
        growth._fill(node, row, weight)
        return growth

    @property
    def is_open(self) -> bool:
        return len(self.luck) > 0

    @property
    def n_finished(self) -> int:
        return sum(len(feature) for feature, *_ in self.levels)

    def split(
        self, feature: np.ndarray, threshold: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        """Finalize the open nodes, route their samples to the children, and return the left child indices."""
        left = self.finish(feature, threshold)
        child = (left - self.n_finished)[self.node] + goes_right
        self._fill(
            *_filter_arrays((feature != LEAF)[self.node], child, self.row, self.weight)
        )
        return left

    def finish(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Like `split`, but the caller must update the children's counts and samples."""
        internal = np.flatnonzero(feature != LEAF)
        left = np.zeros(len(feature), int)
        left[internal] = self.n_finished + len(feature) + 2 * np.arange(len(internal))
        self.levels.append((feature, threshold, left, self.counts, self.owner))
        self.owner, self.luck = self.owner[internal].repeat(2), derive_child_seeds(
            self.luck[internal]
        )
        return left

    def forest(self) -> Forest:
        """Assemble the finished levels into a `Forest`."""
        return Forest(self.n_trees, *map(np.hstack, zip(*self.levels)))

    def _fill(self, node: np.ndarray, row: np.ndarray, weight: np.ndarray) -> None:
        shape = self.n_classes, len(self.luck)
        self.counts = np.bincount(
            self.y[row] * shape[1] + node, weight, shape[0] * shape[1]
        ).reshape(shape)
        self.node, self.row, self.weight = _filter_arrays(
            (np.count_nonzero(self.counts, axis=0) > 1)[node], node, row, weight
        )


class Splits(NamedTuple):
    """Each open node's best split, its purity, and the index of the feature draw that produced it."""

    feature: np.ndarray
    threshold: np.ndarray
    purity: np.ndarray
    draw: np.ndarray


class Splitter:
    """Finds the best splits of many nodes at once.

    `x` holds either all features, or a contiguous slice of the `n_features` starting at
    `first_feature`. A sample's tag encodes its weight and class label in one integer.
    """

    def __init__(
        self,
        x: np.ndarray,
        growth: Growth,
        first_feature: int = 0,
        n_features: int | None = None,
    ):
        self.first_feature = first_feature
        self.n_features = n_features or x.shape[1]
        self.n_draws = int(self.n_features**0.5)
        weight, label = np.divmod(
            np.arange((growth.weight.max(initial=0) + 1) * growth.n_classes),
            growth.n_classes,
        )
        self.counts_of_tag = weight << (label * _COUNT_BITS)
        self.lanes = np.arange(growth.n_classes)[:, None] * _COUNT_BITS
        self.tag_bits = len(weight).bit_length()
        self.rank_bits = len(x).bit_length()
        values = np.ascontiguousarray(x.T)
        self.sorted_values = np.sort(values, axis=1)
        ranks = np.stack(list(map(np.searchsorted, self.sorted_values, values)))
        self.ranks = ranks.ravel() << self.tag_bits
        self.compact = (
            _CompactSplitter(ranks, growth) if len(x) < _MAX_COMPACT_ROWS else None
        )

    def best_splits(self, growth: Growth) -> Splits:
        """Find each open node's best split among its drawn features that are in `x`.

        All features are permuted once per level, and each node draws `n_draws` consecutive ones from
        an offset set by its seed. If none of them can split the node, it keeps drawing until one can.
        """
        n_columns, n_rows = self.sorted_values.shape
        feature_order = (
            feature_permutation(growth.seed, len(growth.levels), self.n_features)
            - self.first_feature
        )
        positions = np.flatnonzero((feature_order >= 0) & (feature_order < n_columns))
        columns, positions = np.tile(feature_order[positions], 2), np.append(
            positions, positions + self.n_features
        )
        start = (growth.luck >> 33).astype(int) % self.n_features
        first_draw = np.searchsorted(positions, start)
        splits = Splits(
            np.full(len(start), LEAF),
            *np.zeros((2, len(start))),
            np.zeros(len(start), int),
        )

        def update_best_splits(
            draw_idx: np.ndarray, node: np.ndarray, row: np.ndarray, weight: np.ndarray
        ) -> None:
            if node.size:
                drawn_columns = columns[draw_idx]
                tag = weight * growth.n_classes + growth.y[row]
                samples = node << (self.rank_bits + self.tag_bits) | tag
                split_nodes, purity, threshold = self._best_cuts(
                    np.sort(samples | self.ranks[(drawn_columns * n_rows)[node] + row]),
                    drawn_columns,
                )
                split_nodes, purity, threshold = _filter_arrays(
                    purity > splits.purity[split_nodes], split_nodes, purity, threshold
                )
                splits.feature[split_nodes], splits.threshold[split_nodes] = (
                    drawn_columns[split_nodes] + self.first_feature,
                    threshold,
                )
                splits.purity[split_nodes], splits.draw[split_nodes] = (
                    purity,
                    positions[draw_idx[split_nodes]] - start[split_nodes],
                )

        samples = growth.node, growth.row, growth.weight
        n_local_draws = np.searchsorted(positions, start + self.n_draws) - first_draw
        if self.compact is None:
            for draw_offset in range(n_local_draws.max()):
                active_samples = (
                    samples
                    if draw_offset < n_local_draws.min()
                    else _filter_arrays(
                        (draw_offset < n_local_draws)[growth.node], *samples
                    )
                )
                update_best_splits(first_draw + draw_offset, *active_samples)
        elif growth.node.size and n_local_draws.any():
            nodes, *packed = self.compact.packed(growth)
            draw_offsets = np.arange(n_local_draws.max())[:, None]
            drawn_columns = np.where(
                draw_offsets < n_local_draws[nodes],
                take_unchecked(columns, first_draw[nodes] + draw_offsets),
                n_columns,
            )
            compact_splits = self.compact.best_cuts(*packed, drawn_columns)
            split_nodes, draw_offset, purity, *ranks, _ = _filter_arrays(
                compact_splits.purity > 0, nodes, *compact_splits
            )
            draw_idx = first_draw[split_nodes] + draw_offset
            splits.feature[split_nodes] = columns[draw_idx] + self.first_feature
            splits.threshold[split_nodes] = split_threshold(
                *self.sorted_values[columns[draw_idx], ranks]
            )
            splits.purity[split_nodes], splits.draw[split_nodes] = (
                purity,
                positions[draw_idx] - start[split_nodes],
            )
        unsplit_samples = _filter_arrays(
            (splits.feature == LEAF)[growth.node], *samples
        )
        update_best_splits(
            self.first_varying(columns, first_draw, *unsplit_samples[:2]),
            *unsplit_samples,
        )
        return splits

    def first_varying(
        self,
        columns: np.ndarray,
        first_draw: np.ndarray,
        node: np.ndarray,
        row: np.ndarray,
        n_tried: int = 0,
    ) -> np.ndarray:
        """Return the index in `columns` of each node's first non-constant column, skipping `n_tried` draws.

        Falls back to `first_draw` for nodes where no such column exists.
        """
        n_columns, n_rows = self.sorted_values.shape
        varying_offset = np.full(len(first_draw), n_columns)
        reference_row = np.zeros(len(first_draw), int)
        reference_row[node] = row
        node, row = _filter_arrays(row != reference_row[node], node, row)
        while node.size and n_tried < n_columns:
            draw_offsets = np.arange(n_tried, min(n_tried + _DRAWS_AT_ONCE, n_columns))[
                :, None
            ]
            column_offsets = (
                take_unchecked(columns, first_draw[node] + draw_offsets) * n_rows
            )
            differs = take_unchecked(
                self.ranks, column_offsets + row
            ) != take_unchecked(self.ranks, column_offsets + reference_row[node])
            np.minimum.at(
                varying_offset,
                node,
                np.where(differs, draw_offsets, n_columns).min(axis=0),
            )
            node, row = _filter_arrays((varying_offset == n_columns)[node], node, row)
            n_tried += _DRAWS_AT_ONCE
        return first_draw + varying_offset % n_columns

    def _best_cuts(
        self, samples: np.ndarray, drawn_columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's index, best purity (0 if no split) and threshold.

        `samples` must be sorted by node and rank.
        """
        run_ends = _run_end_indices(samples >> self.tag_bits)
        cumulative_counts = self.counts_of_tag[
            _low_bits(samples, self.tag_bits)
        ].cumsum()[run_ends]
        keys = samples[run_ends] >> self.tag_bits
        last = _run_end_indices(keys >> self.rank_bits)
        first = np.concatenate([[0], last[:-1] + 1])
        size = last - first + 1
        preceding_counts = np.concatenate([[0], cumulative_counts[last[:-1]]])

        child_counts = (
            cumulative_counts - preceding_counts.repeat(size),
            cumulative_counts[last].repeat(size) - cumulative_counts,
        )
        purity = np.add(
            *[
                gini_purity(_low_bits(counts >> self.lanes, _COUNT_BITS))
                for counts in child_counts
            ]
        )
        purity[last] = 0
        best_purity = np.maximum.reduceat(purity, first)
        best_idx = np.flatnonzero(purity == best_purity.repeat(size))
        best_idx = best_idx[np.searchsorted(best_idx, first)]

        nodes = keys[last] >> self.rank_bits
        ranks = _low_bits(
            keys[[best_idx, np.minimum(best_idx + 1, last)]], self.rank_bits
        )
        return (
            nodes,
            best_purity,
            split_threshold(*self.sorted_values[drawn_columns[nodes], ranks]),
        )


class _BestSplits(NamedTuple):
    """Each node's best split: draw offset, purity (0 if no split), adjacent ranks and left child tally."""

    step: np.ndarray
    purity: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left: np.ndarray


class _CompactSplitter:
    """Evaluates all of a node's drawn features together, scoring only the splits that can be optimal.

    A node's samples at a column's mode, such as an imputed mean, are not sorted: a single mode entry
    represents them all. Splits inside a run of one class are skipped because they are never optimal
    (Breiman, "Some Properties of Splitting Criteria", 1996).

    A sample is a bit-packed integer. From the low bits up: label, weight and row. An entry has the
    rank in place of the row, followed by its group, a (node, draw) pair. A constant last column is
    used as padding for unused draws.
    """

    def __init__(self, ranks: np.ndarray, growth: Growth):
        self.rank_at = _LABEL_BITS + int(growth.weight.max(initial=0)).bit_length()
        self.group_at = self.rank_at + ranks.shape[1].bit_length()
        self.ranks = ranks = np.pad(ranks.astype(np.int16), [(0, 1), (0, 0)])
        mode_ranks = np.array([np.bincount(column).argmax() for column in ranks])
        self.entries = np.where(
            ranks == mode_ranks[:, None],
            _COMMON,
            ranks.astype(np.uint32) << self.rank_at,
        )
        self.common_entries = (mode_ranks << self.rank_at | _ANY_LABEL).astype(
            np.uint32
        )
        weight, label = np.divmod(np.arange(1 << self.rank_at), 1 << _LABEL_BITS)
        self.tally_of_tag = np.where(
            label == _ANY_LABEL, 0, weight << _TALLY_BITS * label | 1 << _SIZE_AT
        )

    def packed(self, growth: Growth) -> tuple[np.ndarray, ...]:
        """Return the impure open nodes, their packed samples grouped by node, and their tallies."""
        tag = growth.weight << _LABEL_BITS | growth.y[growth.row]
        samples = np.sort(growth.node << 32 | growth.row << self.rank_at | tag).astype(
            np.uint32
        )
        size = np.bincount(growth.node)
        nodes = np.flatnonzero(size)
        weights = (
            growth.counts[:, nodes].astype(int)
            << _TALLY_BITS * np.arange(growth.n_classes)[:, None]
        )
        return nodes, samples, weights.sum(axis=0) | size[nodes] << _SIZE_AT

    def rows_of(self, samples: np.ndarray) -> np.ndarray:
        """Extract the row index from each packed sample."""
        return (samples >> self.rank_at).astype(int)

    def parted(
        self,
        samples: np.ndarray,
        size: np.ndarray,
        column: np.ndarray,
        split_rank: np.ndarray,
        child_mask: np.ndarray,
    ) -> np.ndarray:
        """Partition the samples into the children selected by `child_mask`, all left children first."""
        node = np.arange(len(size)).repeat(size)
        n_rows = self.ranks.shape[1]
        rank = take_unchecked(
            self.ranks, take_unchecked(column * n_rows, node) + self.rows_of(samples)
        )
        left_bound, right_bound = np.where(
            child_mask, split_rank, [[-1], [n_rows]]
        ).astype(np.int16)
        sample_masks = rank <= take_unchecked(left_bound, node), rank > take_unchecked(
            right_bound, node
        )
        return np.concatenate(
            [take_unchecked(samples, mask.nonzero()[0]) for mask in sample_masks]
        )

    def best_cuts(
        self, samples: np.ndarray, tallies: np.ndarray, drawn_columns: np.ndarray
    ) -> _BestSplits:
        """Find each node's best split among `drawn_columns`, which has shape (draws, nodes)."""
        (n_draws, n_nodes), size = drawn_columns.shape, tallies >> _SIZE_AT
        below, above = np.zeros((2, n_nodes), np.uint32)
        best_purity, left = np.zeros((2, n_nodes), np.int64)
        sample_offsets = np.append(0, size.cumsum())
        max_batch_nodes = ((1 << 32 - self.group_at) - 1) // n_draws
        start = 0
        while start < n_nodes:
            end = sample_offsets.searchsorted(
                sample_offsets[start] + _CELLS_AT_ONCE // n_draws, "right"
            )
            end = min(end, start + max_batch_nodes, n_nodes)
            entries = self._sorted_entries(
                samples[sample_offsets[start] : sample_offsets[end]],
                size[start:end],
                drawn_columns[:, start:end],
            )
            candidates, group, signed_tally, purity = self._rated_cuts(
                entries, tallies[start:end].repeat(n_draws)
            )
            first = group.searchsorted(np.arange(end - start + 1) * n_draws)
            n_candidates = first[1:] - first[:-1]
            nodes, first, n_candidates = _filter_arrays(
                n_candidates > 0, np.arange(start, end), first[:-1], n_candidates
            )
            # Non-negative floats sort in the same order as their bit patterns, which are faster to compare.
            purity = purity.view(np.int64)
            best_purity[nodes] = max_purity = np.maximum.reduceat(purity, first)
            max_indices = (purity == max_purity.repeat(n_candidates)).nonzero()[0]
            best_idx = max_indices[max_indices.searchsorted(first)]
            below[nodes], above[nodes], left[nodes] = (
                entries[candidates[best_idx]],
                entries[candidates[best_idx] + 1],
                signed_tally[best_idx],
            )
            start = end
        draw_offset = (below >> self.group_at) % n_draws
        below, above = (
            self.rows_of(_low_bits(entry, self.group_at)) for entry in (below, above)
        )
        return _BestSplits(
            draw_offset,
            best_purity.view(float),
            below,
            above,
            left + tallies * (left < 0),
        )

    def _sorted_entries(
        self, samples: np.ndarray, size: np.ndarray, drawn_columns: np.ndarray
    ) -> np.ndarray:
        """Return the sorted entries of all groups, with one mode entry per group and a trailing sentinel."""
        flat_indices = (drawn_columns * self.ranks.shape[1]).repeat(size, axis=1)
        flat_indices += self.rows_of(samples)
        entries = take_unchecked(self.entries, flat_indices)
        non_mode_idx = (entries != _COMMON).ravel().nonzero()[0]
        draw_keys = (
            np.arange(len(drawn_columns), dtype=np.uint32)[:, None] << self.group_at
        )
        node_keys = (
            np.arange(0, drawn_columns.size, len(drawn_columns), dtype=np.uint32)
            << self.group_at
        )
        entries |= node_keys.repeat(size) | _low_bits(samples, self.rank_at)
        entries += draw_keys
        mode_entries = (
            take_unchecked(self.common_entries, drawn_columns) | node_keys + draw_keys
        )
        entries = np.concatenate(
            [
                take_unchecked(entries, non_mode_idx),
                mode_entries.ravel(),
                np.uint32([_COMMON]),
            ]
        )
        entries.sort()
        return entries

    def _rated_cuts(
        self, entries: np.ndarray, group_tallies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score the candidate splits and return each one's entry index, group, signed tally and purity.

        A split lies just after its entry. The signed tally is that of the child without the mode
        entry, negated if it is the right child.
        """
        tag = _low_bits(entries[:-1], self.rank_at)
        cumulative_tallies = take_unchecked(self.tally_of_tag, tag.astype(int)).cumsum()
        mode_idx = (tag == _ANY_LABEL).nonzero()[0]
        group_ends = ((entries[1:] ^ entries[:-1]) >= 1 << self.group_at).nonzero()[0]
        boundary_tallies = np.concatenate(
            [[0], take_unchecked(cumulative_tallies, group_ends)]
        )
        segment_lengths = np.concatenate([mode_idx, [len(tag)]])
        segment_lengths[1:] -= mode_idx
        cumulative_tallies -= boundary_tallies.repeat(segment_lengths)
        # A mode entry that represents no samples becomes a zero-weight tie with the next non-empty entry.
        (empty_idx,) = _filter_arrays(
            boundary_tallies[1:] - boundary_tallies[:-1] == group_tallies, mode_idx
        )
        next_idx = empty_idx + 1
        next_idx[:-1] += next_idx[:-1] == empty_idx[1:]
        entries[empty_idx] = entries[next_idx]

        changed_bits = entries[1:] ^ entries[:-1]
        is_tie = changed_bits < 1 << self.rank_at
        is_class_boundary = _low_bits(changed_bits, _LABEL_BITS) != 0
        is_class_boundary[1:] |= is_tie[:-1]
        is_class_boundary[:-1] |= is_tie[1:]
        candidates = (
            is_class_boundary & ~is_tie & (changed_bits < 1 << self.group_at)
        ).nonzero()[0]
        group = (take_unchecked(entries, candidates) >> self.group_at).astype(int)
        signed_tally = take_unchecked(cumulative_tallies, candidates)
        tally = np.abs(signed_tally)
        return (
            candidates,
            group,
            signed_tally,
            _tally_purity(tally)
            + _tally_purity(take_unchecked(group_tallies, group) - tally),
        )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return `values.take(indices)` without the bounds check, which costs more than the lookup."""
    return values.take(indices, axis, mode="wrap")


def split_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, or the lower value if the midpoint would not separate them."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def bootstrap(set_sizes: Sequence[int], n_trees: int, seed: int) -> list[np.ndarray]:
    """Draw each tree's bootstrap sample from its training set, as (tree, row, draw count) arrays."""
    samples, first_row = [], 0
    for owner, size in enumerate(set_sizes):
        sampled_rows = np.random.default_rng([seed, size]).integers(
            size, size=(n_trees, size)
        )
        draw_counts = np.bincount(
            (sampled_rows + size * np.arange(n_trees)[:, None]).ravel()
        )
        tree, row = np.divmod(np.flatnonzero(draw_counts), size)
        samples.append(
            (tree + owner * n_trees, row + first_row, draw_counts[draw_counts > 0])
        )
        first_row += size
    return list(map(np.concatenate, zip(*samples)))


def feature_permutation(seed: int, level: int, n_features: int) -> np.ndarray:
    """Return the order in which the nodes of a level draw features."""
    return np.random.default_rng([seed, level]).permutation(n_features)


def make_root_seeds(n_trees: int, seed: int) -> np.ndarray:
    """Generate a random seed for each tree's root."""
    return np.random.default_rng(seed).integers(2**64, size=n_trees, dtype=np.uint64)


def derive_child_seeds(parent_seeds: np.ndarray) -> np.ndarray:
    """Derive two child seeds from each parent seed, using the SplitMix64 multipliers."""
    return (
        (parent_seeds ^ parent_seeds >> 31)[:, None]
        * np.uint64([0xBF58476D1CE4E5B9, 0x94D049BB133111EB])
    ).ravel()


def gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return node size minus weighted Gini impurity, given counts of shape (classes, nodes)."""
    return (counts * counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)


def _unpack_class_weights(tallies: np.ndarray) -> tuple[np.ndarray, ...]:
    low = tallies.astype(np.int32)
    high = (tallies >> 2 * _TALLY_BITS).astype(np.int32)
    return _low_bits(low, _TALLY_BITS), low >> _TALLY_BITS, _low_bits(high, _TALLY_BITS)


def _tally_purity(tallies: np.ndarray) -> np.ndarray:
    total_weight, *other_weights = _unpack_class_weights(tallies)
    sum_of_squares = total_weight * total_weight
    for weight in other_weights:
        total_weight += weight
        sum_of_squares += np.square(weight, out=weight)
    return sum_of_squares / total_weight


def _run_end_indices(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1:] != values[:-1], [True]]).nonzero()[0]


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & ((1 << bits) - 1)


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    if mask.all():
        return list(arrays)
    indices = mask.nonzero()[0]
    return [take_unchecked(array, indices) for array in arrays]
