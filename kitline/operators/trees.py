"""Bagged regression trees, grown level by level from histograms that Spark aggregates over all rows.

Each row is stored as its target and one compact bin index per feature. Its bootstrap weight and node assignment in each
tree are recomputed on every pass. MLlib's trainer stores them instead, which takes a kilobyte per row for 100 trees.

Large nodes use histogram subtraction: only the smaller child's histogram is aggregated from rows. Subtracting it from
the parent's gives the larger child's, so passes below the root level aggregate only a fraction of the rows.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from kitline.operators.frames import materialize, union_all

# Pickle this module by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is an array of nodes in breadth-first order. Rows whose ``feature`` bin is above ``cut`` go to the right child,
# ``left + 1``. A leaf's ``left`` points to itself. ``sums`` is complex so that one addition updates two sums: bootstrap
# weights in the real part and weighted targets in the imaginary part.
_NODE_DTYPE = np.dtype(
    [
        ("depth", "i8"),
        ("feature", "i8"),
        ("cut", "i8"),
        ("left", "i8"),
        ("gain", "f8"),
        ("sums", "c16"),
    ]
)

# A block fits in the CPU cache, and each task reads one partition (``part``). These sizes determine the bootstrap
# samples and the summation order, so the partitioning depends only on the row count, never on the cluster.
_ROWS_PER_BLOCK = 1 << 15
_BLOCKS_PER_PART = 64

# Maximum histogram size per tree and pass. A level with too many nodes to fit takes multiple passes.
_CELLS_PER_PASS = 1 << 18

# Maximum number of histogram cells cached per tree level for subtraction at the next level.
_CELLS_KEPT = 1 << 14

# Guards against catastrophic cancellation: a difference below this fraction of the subtracted sum is too imprecise.
_MIN_REMAINDER = 1e-3

# Number of trees whose row-to-node assignments are resolved in a single lookup.
_TREES_PER_LOOKUP = 8

# Maximum number of bin combinations per node in a grid (a joint histogram over several features).
_CELLS_PER_GRID = 1 << 10

# As in MLlib, bin edges are the quantiles of a sample of about this many rows, or ``max_bins**2`` if that is larger.
_BINNING_SAMPLE_ROWS = 10_000

# Relative tolerance within which the difference between two means is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Lookup table that maps each 16-bit random draw to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_NONZERO_DRAW = int(np.searchsorted(_POISSON_LOOKUP, 1))

# Maps a tree ID to the tree and the range of candidate nodes that a pass tries to split.
Frontier = Mapping[int, tuple[np.ndarray, range]]

# Maps the node IDs of one tree to the parent histograms cached for subtraction in a later pass.
HistogramCache = Mapping[int, np.ndarray]


class BaggedTrees:
    """A tree ensemble on one training set, grown incrementally to the requested depth. Existing levels are reused.

    Attributes:
        edges: For each feature, the ascending upper edges of all bins except the last.
        blocks: The binned, materialized training examples.
    """

    def __init__(
        self,
        training_df: DataFrame,
        features: Sequence[str],
        row_count: int,
        max_bins: int,
        tree_count: int,
        seed: int,
    ) -> None:
        """Bin and materialize ``row_count`` rows with double ``features`` and ``_target`` columns and a row ``_hash``."""
        self.edges = _compute_bin_edges(training_df, features, row_count, max_bins)
        self._bin_counts = [len(edges) + 1 for edges in self.edges]
        self._seed = seed
        self._trees = [_make_leaves(0, np.zeros(1), np.zeros(1))] * tree_count
        self._tried = [0] * tree_count
        self._kept: list[HistogramCache] = [{}] * tree_count
        edges_by_name = dict(zip(features, self.edges))

        def pack(block: pa.Table) -> pa.Table:
            return _pack_block(edges_by_name, block)

        block_count = math.ceil(row_count / _ROWS_PER_BLOCK)
        partition_count = math.ceil(block_count / _BLOCKS_PER_PART)
        self.blocks = materialize(
            training_df.withColumn(
                "_block", pmod("_hash", lit(block_count)).cast("int")
            )
            .repartition(math.ceil(block_count / 8), "_block")
            .groupBy("_block")
            .applyInArrow(pack, "block long, bins binary, targets binary")
            .withColumn("part", (col("block") % partition_count).cast("int"))
            .repartitionById(partition_count, "part")
            .sortWithinPartitions("part", "block")
        )
        # With too few partitions to saturate the cluster, several tasks read each partition, for different trees.
        task_count = min(
            3 * training_df.sparkSession.sparkContext.defaultParallelism, block_count
        )
        self._tasks_per_part = math.ceil(task_count / partition_count)

    def to_depth(self, max_depth: int) -> list[np.ndarray]:
        """Return the trees with at most ``max_depth`` splits from root to leaf. Depth 0 still requires one pass."""
        while frontier := self._frontier(max(max_depth, 1)):
            for tree_id, nodes, parents, sums in self._pass(frontier).collect():
                tree, next_node = (
                    np.frombuffer(nodes, _NODE_DTYPE),
                    frontier[tree_id][1].stop,
                )
                histograms = np.frombuffer(sums, complex).reshape(
                    -1, len(self._bin_counts), max(self._bin_counts)
                )
                cache = {**self._kept[tree_id], **dict(zip(parents, histograms))}
                self._kept[tree_id] = {
                    node: cache[node]
                    for node in cache
                    if tree["left"][node] >= next_node
                }
                self._trees[tree_id], self._tried[tree_id] = tree, next_node
        return [_top(tree, max_depth) for tree in self._trees]

    def _frontier(self, max_depth: int) -> Frontier:
        # An even node limit keeps siblings in the same pass.
        max_nodes = 2 * max(
            _CELLS_PER_PASS // (2 * len(self._bin_counts) * max(self._bin_counts)), 1
        )
        frontier = {}
        for tree_id, (tree, next_node) in enumerate(zip(self._trees, self._tried)):
            if (
                next_node < len(tree)
                and (level := tree["depth"][next_node]) < max_depth
            ):
                frontier[tree_id] = (
                    tree,
                    range(next_node, np.searchsorted(tree["depth"], level + 1))[
                        :max_nodes
                    ],
                )
        return frontier

    def _pass(self, frontier: Frontier) -> DataFrame:
        bin_counts, caches = self._bin_counts, self._kept

        def split(tree_histograms: pa.Table) -> pa.Table:
            return _split_nodes(frontier, caches, bin_counts, tree_histograms)

        trees = list(frontier.items())
        step = min(self._tasks_per_part, len(frontier))
        mappers = [
            partial(
                _compute_histograms, dict(trees[offset::step]), bin_counts, self._seed
            )
            for offset in range(step)
        ]
        histograms = union_all(
            self.blocks.mapInArrow(mapper, "tree long, part long, sums binary")
            for mapper in mappers
        )
        return histograms.groupBy("tree").applyInArrow(
            split, "tree long, nodes binary, kept array<long>, sums binary"
        )


def _compute_bin_edges(
    training_df: DataFrame, features: Sequence[str], row_count: int, max_bins: int
) -> list[np.ndarray]:
    is_sampled = pmod(xxhash64("_hash"), lit(row_count)) < max(
        max_bins**2, _BINNING_SAMPLE_ROWS
    )
    sample = training_df.where(is_sampled).groupBy(*features).count().toArrow()
    edges = []
    for name in features:
        values, inverse = np.unique(sample[name].to_numpy(), return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            ranks = np.bincount(inverse, sample["count"].to_numpy()).cumsum()
            midpoints = midpoints[
                np.unique(
                    np.searchsorted(
                        ranks[:-2], np.arange(1, max_bins) * ranks[-1] / max_bins
                    )
                )
            ]
        edges.append(midpoints)
    return edges


def _pack_block(edges: Mapping[str, np.ndarray], block: pa.Table) -> pa.Table:
    rows = block.sort_by([(name, "ascending") for name in ("_hash", "_target", *edges)])
    targets, *columns = (rows[name].to_numpy() for name in ("_target", *edges))
    if not np.isfinite([targets, *columns]).all():
        raise ValueError("Targets and features must be finite numbers.")
    bins = np.stack(list(map(np.searchsorted, edges.values(), columns)))
    compact_bins = bins.astype(np.min_scalar_type(max(map(len, edges.values()))))
    return pa.table(
        {
            "block": [rows["_block"][0].as_py()],
            "bins": [compact_bins.tobytes()],
            "targets": [targets.tobytes()],
        }
    )


def _compute_histograms(
    frontier: Frontier,
    bin_counts: Sequence[int],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the bootstrap sample's sums by node, feature and bin for each partition and tree (summed nodes only)."""
    bin_dtype = np.min_scalar_type(max(bin_counts) - 1)
    for partition_id, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda row: row["part"]
    ):
        blocks = [
            (
                row["block"],
                np.frombuffer(row["bins"], bin_dtype),
                np.frombuffer(row["targets"]),
            )
            for row in rows
        ]
        row_count = sum(len(targets) for *_, targets in blocks)
        trees_by_grids = {}
        for tree_id, (tree, candidates) in frontier.items():
            rows_per_node = row_count // np.count_nonzero(
                tree["depth"] == tree["depth"][candidates.start]
            )
            grids = _group_features_into_grids(
                bin_counts, min(_CELLS_PER_GRID, rows_per_node // 2)
            )
            trees_by_grids.setdefault(tuple(map(tuple, grids)), []).append(tree_id)
        for grids, tree_ids in trees_by_grids.items():
            for start in range(0, len(tree_ids), _TREES_PER_LOOKUP):
                tree_batch = {
                    tree_id: frontier[tree_id]
                    for tree_id in tree_ids[start : start + _TREES_PER_LOOKUP]
                }
                for tree_id, sums in zip(
                    tree_batch,
                    _accumulate_grid_sums(blocks, tree_batch, grids, bin_counts, seed),
                ):
                    yield pa.record_batch(
                        {
                            "tree": [tree_id],
                            "part": [partition_id],
                            "sums": [sums.tobytes()],
                        }
                    )


def _accumulate_grid_sums(
    blocks: Sequence[tuple],
    frontier: Frontier,
    grids: Sequence[Sequence[int]],
    bin_counts: Sequence[int],
    seed: int,
) -> list[np.ndarray]:
    """Build histograms for a batch of trees. Features share grids, so a row is added once per grid, not per feature."""
    summed_nodes = [
        (tree, _summed_nodes(tree, candidates, bin_counts))
        for tree, candidates in frontier.values()
    ]
    cell_masks = _cell_masks(summed_nodes, grids, bin_counts)
    totals = [
        [np.zeros((len(nodes), len(masks)), complex) for masks in cell_masks]
        for _, nodes in summed_nodes
    ]
    for block_id, bins, targets in blocks:
        cells = [
            _cell_indices(bins.reshape(len(bin_counts), -1), grid, bin_counts)
            for grid in grids
        ]
        row_masks = reduce(
            operator.iand,
            (masks.take(cell, axis=0) for masks, cell in zip(cell_masks, cells)),
        )
        for tree_index, (tree_id, tree_totals) in enumerate(zip(frontier, totals)):
            words = np.ascontiguousarray(row_masks[:, tree_index].T)
            sample_indices, row_stats = _bootstrap(
                targets, [seed, tree_id, block_id], reduce(operator.or_, words) != 0
            )
            nodes = (
                _decode_node_indices(words, sample_indices)
                if len(tree_totals[0]) > 1
                else 0
            )
            for total, cell in zip(tree_totals, cells):
                flat_indices = (
                    cell.take(sample_indices, mode="clip") + nodes * total.shape[1]
                )
                np.add.at(total.ravel(), flat_indices.astype(np.intp), row_stats)
    return [_sums_by_feature(tree_totals, grids, bin_counts) for tree_totals in totals]


def _sums_by_feature(
    totals: Sequence[np.ndarray],
    grids: Sequence[Sequence[int]],
    bin_counts: Sequence[int],
) -> np.ndarray:
    sums = np.zeros((len(totals[0]), len(bin_counts), max(bin_counts)), complex)
    for grid, total in zip(grids, totals):
        shape = [bin_counts[feature] for feature in grid]
        for axis, feature in enumerate(grid):
            reshaped = total.reshape(
                len(total), math.prod(shape[:axis]), shape[axis], -1
            )
            sums[:, feature, : shape[axis]] = reshaped.sum(axis=(1, 3))
    return sums


def _subtraction_nodes(
    tree: np.ndarray, candidates: range, bin_counts: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the ``candidates`` that use histogram subtraction (parent minus sibling), their parents and siblings."""
    weights = tree["sums"].real
    totals = abs(tree["sums"].imag)
    min_rows = max(
        _ROWS_PER_BLOCK, weights[0] * len(bin_counts) * max(bin_counts) / _CELLS_KEPT
    )
    parents = np.flatnonzero(
        (tree["left"] != np.arange(len(tree))) & (weights >= min_rows)
    )
    left = tree["left"][parents]
    right_is_larger = weights[left + 1] > weights[left]
    larger = left + right_is_larger
    smaller = left + ~right_is_larger
    eligible = (
        (candidates.start <= larger)
        & (larger < candidates.stop)
        & (totals[larger] >= _MIN_REMAINDER * totals[smaller])
    )
    return larger[eligible], parents[eligible], smaller[eligible]


def _summed_nodes(
    tree: np.ndarray, candidates: range, bin_counts: Sequence[int]
) -> np.ndarray:
    return np.setdiff1d(candidates, _subtraction_nodes(tree, candidates, bin_counts)[0])


def _group_features_into_grids(
    bin_counts: Sequence[int], max_cells: int
) -> list[list[int]]:
    """Group features into grids of at most ``max_cells`` bin combinations."""
    grids, cell_count = [], math.inf
    for feature in sorted(
        range(len(bin_counts)), key=lambda feature: -bin_counts[feature]
    ):
        cell_count *= bin_counts[feature]
        if cell_count > max_cells:
            grids.append([])
            cell_count = bin_counts[feature]
        grids[-1].append(feature)
    return grids


def _cell_indices(
    columns: np.ndarray, grid: Sequence[int], bin_counts: Sequence[int]
) -> np.ndarray:
    first_feature, *other_features = grid
    cells = columns[first_feature]
    for feature in other_features:
        cells = cells * np.uint16(bin_counts[feature]) + columns[feature]
    return cells


def _cell_masks(
    summed_nodes: Sequence[tuple[np.ndarray, np.ndarray]],
    grids: Sequence[Sequence[int]],
    bin_counts: Sequence[int],
) -> list[np.ndarray]:
    """Build each grid's bitmasks, indexed by cell and tree, with a bit set for each summed node the cell can reach."""
    max_nodes = max(len(nodes) for _, nodes in summed_nodes)
    masks = np.stack(
        [
            _node_masks(tree, nodes, math.ceil(max_nodes / 64), bin_counts)
            for tree, nodes in summed_nodes
        ]
    )
    bin_masks = masks.astype(
        np.min_scalar_type((1 << min(max_nodes, 64)) - 1)
    ).transpose(2, 3, 0, 1)

    def intersect_masks(acc: np.ndarray, feature_masks: np.ndarray) -> np.ndarray:
        return (acc[:, None] & feature_masks).reshape(-1, *acc.shape[1:])

    return [
        reduce(
            intersect_masks,
            [bin_masks[feature, : bin_counts[feature]] for feature in grid],
        ).copy()
        for grid in grids
    ]


def _node_masks(
    tree: np.ndarray, nodes: np.ndarray, word_count: int, bin_counts: Sequence[int]
) -> np.ndarray:
    """Build bitmasks indexed by 64-bit word, feature and bin, with a bit set for each of ``nodes`` the bin can reach."""
    parents = np.flatnonzero(tree["left"] != np.arange(len(tree)))
    bins = np.arange(max(bin_counts))
    reachable = np.zeros((64 * word_count, len(bin_counts), len(bins)), bool)
    bit_indices = np.arange(len(nodes))
    reachable[bit_indices] = True
    while nodes.any():
        bit_indices = bit_indices[nodes > 0]
        children = nodes[nodes > 0]
        nodes = parents[(children - 1) // 2]
        is_left = children == tree["left"][nodes]
        reachable[bit_indices, tree["feature"][nodes]] &= (
            bins <= tree["cut"][nodes, None]
        ) == is_left[:, None]
    shifts = np.arange(64, dtype=np.uint64)[:, None, None]
    return (reachable.reshape(-1, 64, *reachable.shape[1:]) << shifts).sum(axis=1)


def _decode_node_indices(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the node index of each of ``rows``: the position of the single set bit in its bitmask."""
    nodes, *lower_offsets = (
        np.bitwise_count(word.take(rows, mode="clip") - 1).astype(np.int32)
        for word in words[::-1]
    )
    for offset in lower_offsets:
        nodes = offset + (offset == 64) * nodes
    return nodes


def _bootstrap(
    targets: np.ndarray, seed: Sequence[int], is_wanted: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Bootstrap the rows selected by ``is_wanted``; return the sampled indices and their contributions to node sums."""
    draws = (
        np.random.PCG64(seed)
        .random_raw(len(targets) // 4 + 1)
        .view(np.uint16)[: len(targets)]
    )
    sample_indices = np.flatnonzero((draws >= _FIRST_NONZERO_DRAW) & is_wanted)
    row_stats = _POISSON_LOOKUP.take(
        draws.take(sample_indices, mode="clip"), mode="clip"
    ).astype(complex)
    np.multiply(
        row_stats.real, targets.take(sample_indices, mode="clip"), out=row_stats.imag
    )
    return sample_indices, row_stats


def _merge_frontier_histograms(
    tree: np.ndarray,
    candidates: range,
    kept: HistogramCache,
    bin_counts: Sequence[int],
    histograms: pa.Table,
) -> np.ndarray:
    """Merge one tree's histograms across all partitions, indexed by candidate node, feature and bin."""
    sorted_buffers = (
        histograms["sums"][index].as_buffer()
        for index in np.argsort(histograms["part"].to_numpy())
    )
    sums = np.zeros((len(candidates), len(bin_counts), max(bin_counts)), complex)
    summed_indices = _summed_nodes(tree, candidates, bin_counts) - candidates.start
    sums[summed_indices] = sum(
        np.frombuffer(buffer, complex) for buffer in sorted_buffers
    ).reshape(-1, *sums.shape[1:])
    for node, parent, sibling in zip(*_subtraction_nodes(tree, candidates, bin_counts)):
        difference = kept[parent] - sums[sibling - candidates.start]
        sums[node - candidates.start] = np.where(difference.real > 0, difference, 0)
    return sums


def _split_nodes(
    frontier: Frontier,
    kept: Sequence[HistogramCache],
    bin_counts: Sequence[int],
    histograms: pa.Table,
) -> pa.Table:
    """Apply the split with the largest variance reduction, if any, to each candidate node of one tree."""
    tree_id = histograms["tree"][0].as_py()
    max_bins = max(bin_counts)
    tree, candidates = frontier[tree_id]
    sums = _merge_frontier_histograms(
        tree, candidates, kept[tree_id], bin_counts, histograms
    )
    left_sums = sums.cumsum(axis=2)
    right_sums = np.zeros_like(sums)
    right_sums[:, :, :-1] = sums[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    left_sums = left_sums.reshape(len(candidates), -1)
    right_sums = right_sums.reshape(len(candidates), -1)

    mean_diff = mean_target(left_sums) - mean_target(right_sums)
    gains = (
        left_sums.real
        * right_sums.real
        * (mean_diff / np.maximum(left_sums.real + right_sums.real, 1)) ** 2
    )
    gains[abs(mean_diff) <= _ROUNDING_TOLERANCE * abs(mean_target(left_sums))] = 0
    parents = np.flatnonzero(gains.max(axis=1) > 0)
    best_splits = gains[parents].argmax(axis=1)

    tree = tree.copy()
    nodes = tree[candidates.start : candidates.stop]
    if candidates.start == 0:
        nodes["sums"] = left_sums[:, -1]
    nodes["gain"] = gains.max(axis=1)
    nodes["feature"][parents], nodes["cut"][parents] = np.divmod(best_splits, max_bins)
    nodes["left"][parents] = len(tree) + 2 * np.arange(len(parents))
    child_sums = np.stack(
        [left_sums[parents, best_splits], right_sums[parents, best_splits]], axis=1
    ).ravel()
    children = _make_leaves(
        len(tree), nodes["depth"][parents].repeat(2) + 1, child_sums
    )
    new_tree = np.concatenate([tree, children])
    _, cached_parents, _ = _subtraction_nodes(
        new_tree, range(len(tree), len(new_tree)), bin_counts
    )
    cached_sums = sums[cached_parents - candidates.start].tobytes()
    return pa.table(
        {
            "tree": [tree_id],
            "nodes": [new_tree.tobytes()],
            "kept": [cached_parents],
            "sums": [cached_sums],
        }
    )


def mean_prediction(nodes: pa.Table, feature_cols: Sequence[Column]) -> Column:
    """Return each row's mean leaf prediction across all trees. Tree traversal is vectorized over each batch of rows.

    ``nodes`` has one row per ``tree`` and node ``id``, with ``feature``, ``threshold``, ``left``, ``right`` and
    ``prediction`` columns. A leaf's ``left`` and ``right`` point to itself.
    """
    nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
    fields = [nodes[name].to_numpy() for name in ("feature", "threshold", "prediction")]
    fields.append(
        np.stack([nodes["left"].to_numpy(), nodes["right"].to_numpy()], axis=1)
    )
    trees = list(
        zip(
            *(
                np.split(field, np.flatnonzero(nodes["id"].to_numpy() == 0)[1:])
                for field in fields
            )
        )
    )
    depths = [_tree_depth(children) for *_, children in trees]

    def predict(*columns: pa.Array) -> pa.Array:
        values = np.concatenate([column.to_numpy() for column in columns])
        if np.isnan(values).any():
            raise ValueError("Features must be numbers.")
        row_indices = np.arange(len(columns[0]))
        total = np.zeros(len(columns[0]))
        for (feature, threshold, prediction, children), depth in zip(trees, depths):
            node_ids = np.zeros(1, np.intp)
            feature_offsets = feature * len(row_indices)
            for _ in range(depth):
                feature_values = values.take(
                    feature_offsets.take(node_ids, mode="clip") + row_indices,
                    mode="clip",
                )
                goes_right = feature_values > threshold.take(node_ids, mode="clip")
                node_ids = children.take(node_ids + node_ids + goes_right, mode="clip")
            total += prediction.take(node_ids, mode="clip")
        return pa.array(total / len(trees))

    return arrow_udf(predict, "double")(*feature_cols)


def _tree_depth(children: np.ndarray) -> int:
    level_nodes, depth = np.zeros(1, np.intp), 0
    while len(
        level_nodes := children[
            level_nodes[children[level_nodes, 0] != level_nodes]
        ].ravel()
    ):
        depth += 1
    return depth


def mean_target(sums: np.ndarray) -> np.ndarray:
    """Return the weighted mean target for each entry of ``sums``, or 0 for entries with no rows."""
    return sums.imag / np.maximum(sums.real, 1)


def _make_leaves(start_id: int, depths: np.ndarray, sums: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(depths), _NODE_DTYPE)
    leaves["depth"], leaves["sums"], leaves["left"] = (
        depths,
        sums,
        start_id + np.arange(len(depths)),
    )
    return leaves


def _top(tree: np.ndarray, max_depth: int) -> np.ndarray:
    upper_levels = tree[tree["depth"] < max_depth]
    last_level = tree[tree["depth"] == max_depth]
    return np.concatenate(
        [
            upper_levels,
            _make_leaves(len(upper_levels), last_level["depth"], last_level["sums"]),
        ]
    )
