"""Chosen-path trees, which group similar sets into small nodes for a set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
node samples 1 / threshold MinHash functions on average and splits on each one's value (token). A
pair at the threshold therefore shares one child in expectation, while less similar pairs are pruned
level by level. Independent trees repeat this until the target recall is reached.

Spark splits the nodes that are too large for one task. Each task then continues the recursion
locally and compares the sketches of all pairs within its small nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, lit

from dipsift.llm.arrays import (
    binary_array,
    get_byte_buffer,
    list_array,
    mix,
    concat_ranges,
    run_ends,
    sliced_udf,
    slice_by_weight,
    struct_array,
    to_utf8_bytes,
)
from dipsift.llm.tables import Stage
from dipsift.llm.words import hashed_shingles, split_words

# Number of MinHash tokens per set. The sketch stores one byte of each.
N_TOKENS = 192

# A node becomes a leaf once it needs at most this many comparisons per member on average.
_LEAF_PARTNERS = 32

# Number of shingles or pairs processed per block.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class TreeConfig:
    """Tree parameters. A candidate pair needs at least `min_agreement` matching sketch tokens."""

    threshold: float
    n_trees: int
    max_depth: int
    min_agreement: int
    seed: int

    def branch(self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray) -> tuple:
        """Assign rows of `tokens` to child nodes and return the child ids and their row indices."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        n_branches = int(min_branches) + (mix(nodes, 0) / 2.0**64 < extra_prob)
        branches = mix(
            np.repeat(nodes, n_branches),
            concat_ranges(np.ones_like(n_branches), n_branches),
        )
        rows = np.repeat(rows, n_branches)
        return mix(branches, tokens[rows, branches % N_TOKENS]).view(np.int64), rows


def plan_trees(
    threshold: float, recall: float, max_depth: int, seed: int = 0
) -> TreeConfig:
    """Choose the fewest trees that achieve `recall` for pairs at `threshold`, even at `max_depth`.

    Nearly all pairs reach a leaf much earlier. These can be missed only by the sketch filter,
    which is allotted 1% of the false negative budget.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and max_depth >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1) and max_depth be positive"
        )
    match_counts = np.arange(N_TOKENS + 1)
    match_probs = np.array([float(math.comb(N_TOKENS, n)) for n in match_counts])
    match_probs *= threshold**match_counts * (1 - threshold) ** match_counts[::-1]
    min_agreement = int(np.searchsorted(match_probs.cumsum(), (1 - recall) / 100))

    min_branches, extra_prob = divmod(1 / threshold, 1)
    survival_probs = (match_counts >= min_agreement).astype(float)
    for _ in range(max_depth):
        miss_probs = 1 - survival_probs * match_counts / N_TOKENS
        survival_probs = 1 - miss_probs**min_branches * (
            1 - extra_prob + extra_prob * miss_probs
        )
    n_trees = next(
        n for n in count(1) if match_probs @ (1 - survival_probs) ** n <= 1 - recall
    )
    return TreeConfig(threshold, n_trees, max_depth, min_agreement, seed)


def signature(text: Column, shingle_size: int, config: TreeConfig) -> Column:
    """Compute a text's `n_shingles`, MinHash `sketch` and first-level `nodes` across all trees."""
    multipliers = mix(np.arange(N_TOKENS), ~config.seed).astype(np.uint32)[:, None] | 1
    roots = mix(np.arange(config.n_trees), config.seed + 1)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = hashed_shingles(split_words(texts), shingle_size)
        min_hashes = np.array(
            [_min_hash_shingles(shingles, multipliers) for shingles in sets]
        )
        tokens = mix(min_hashes, np.arange(N_TOKENS))
        rows = np.repeat(np.arange(len(sets)), len(roots))
        nodes, rows = config.branch(np.tile(roots, len(sets)), rows, tokens)
        sketches = binary_array(
            tokens.astype(np.uint8), N_TOKENS * np.arange(len(sets) + 1)
        )
        return struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            sketch=sketches.cast(pa.binary()),
            nodes=list_array(nodes, np.bincount(rows)),
        )

    return sliced_udf(
        compute_signatures, "n_shingles bigint, sketch binary, nodes array<bigint>"
    )(to_utf8_bytes(text))


def grow_trees(
    sets: DataFrame, config: TreeConfig, max_task_rows: int, stage: Stage
) -> DataFrame:
    """Split nodes until they fit in a task, returning `vertex`, `node`, `depth` and `n_members`.

    Returned nodes have 2 to `max_task_rows` members, or more at the maximum depth. Each level
    shuffles only integer pairs, pre-aggregates counts map-side and never collects a node's members.
    """

    def branch_nodes(nodes: pa.Array, sketches: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(nodes).to_numpy()
        children, rows = config.branch(
            nodes.flatten().to_numpy(), rows, _sketch_matrix(sketches)
        )
        return list_array(children, np.bincount(rows, minlength=len(nodes)))

    children = explode(arrow_udf(branch_nodes, "array<bigint>")("nodes", "sketch"))
    level_df = sets.select("vertex", explode("nodes").alias("node"))
    finished_dfs = []
    for depth in count(1):
        counts_df = level_df.groupBy("node").agg(F.count("*").alias("n_members"))
        sizes_df = stage(counts_df.filter("n_members > 1"))
        members_df = stage(
            level_df.join(sizes_df, "node").withColumn("depth", lit(depth))
        )
        needs_split = (col("n_members") > max_task_rows) & lit(depth < config.max_depth)
        finished_dfs.append(members_df.filter(~needs_split))
        if sizes_df.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, finished_dfs)
        paths_df = (
            members_df.filter(needs_split)
            .groupBy("vertex")
            .agg(collect_list("node").alias("nodes"))
        )
        sketches_df = paths_df.join(sets.select("vertex", "sketch"), "vertex")
        level_df = stage(sketches_df.select("vertex", children.alias("node")))


def candidate_pairs(members: pa.RecordBatch, config: TreeConfig) -> Iterator[tuple]:
    """Yield blocks of row pairs that share a leaf, differ in `component` and have similar sketches.

    The batch must contain all rows of each `cell`: a node, or part of one at the maximum depth.
    """
    sketches = _sketch_matrix(members["sketch"])
    cells, nodes, depths, components = (
        members[name].to_numpy() for name in ("cell", "node", "depth", "component")
    )
    rows = np.arange(len(members))
    while len(rows):
        order = np.lexsort((components[rows], nodes, cells[rows]))
        nodes, rows = nodes[order], rows[order]
        node_ends = run_ends(cells[rows], nodes)
        candidate_starts = run_ends(node_ends, components[rows])
        n_candidates = node_ends - candidate_starts

        # Splitting a node whose members are all similar would duplicate it without shrinking it.
        match_counts = _count_matching_tokens(sketches, rows, rows[node_ends - 1])
        is_leaf = (
            (_node_means(node_ends, n_candidates) <= _LEAF_PARTNERS)
            | (_node_means(node_ends, match_counts) >= config.min_agreement)
            | (depths[rows] >= config.max_depth)
        )
        n_candidates *= is_leaf
        for block in slice_by_weight(n_candidates, _BLOCK_SIZE):
            left = np.repeat(rows[block], n_candidates[block])
            right = rows[concat_ranges(candidate_starts[block], n_candidates[block])]
            is_similar = (
                _count_matching_tokens(sketches, left, right) >= config.min_agreement
            )
            yield left[is_similar], right[is_similar]
        nodes, rows = config.branch(nodes[~is_leaf], rows[~is_leaf], sketches)
        depths = depths + 1


def _min_hash_shingles(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each odd multiplier's permutation, or zeros if empty."""
    if not len(shingles):
        return np.zeros(N_TOKENS, np.uint64)
    min_hashes = shingles[:0]
    for start in range(0, len(shingles), _BLOCK_SIZE):
        candidates = np.concatenate([min_hashes, shingles[start : start + _BLOCK_SIZE]])
        min_hashes = candidates[
            (multipliers * candidates.astype(np.uint32)).argmin(axis=1)
        ]
    return min_hashes


def _sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return get_byte_buffer(sketches)[0].reshape(-1, N_TOKENS)


def _count_matching_tokens(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_equal = sketches.take(left, axis=0) == sketches.take(right, axis=0)
    return np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1, dtype=np.uint8)


def _node_means(node_ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(node_ends, values)[node_ends] / np.bincount(node_ends)[node_ends]
