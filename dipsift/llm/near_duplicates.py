"""Near-duplicate document clustering using a chosen-path similarity join on word shingle sets.

1. Identical texts are deduplicated into a single vertex with a MinHash signature.
2. The `chosen_path` trees generate candidates for each vertex.
3. Mutual candidates are assigned to a block, where their full shingle sets are compared.
4. Candidate pairs that span two blocks and are not yet connected are also compared.

Only connected components are needed, so already connected pairs are skipped and candidate pairs are
never shuffled: a group of n near-duplicates produces about n edges. Only texts with at least one
candidate are compared.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from dipsift.llm.arrays import (
    mix,
    offsets,
    concat_ranges,
    run_starts,
    run_sums,
    to_utf8_bytes,
)
from dipsift.llm.chosen_path import (
    TreeConfig,
    candidate_pairs,
    grow_trees,
    plan_trees,
    signature,
)
from dipsift.llm.components import connected_components, min_by_label, merge_labels
from dipsift.llm.tables import (
    Stage,
    hint_shuffle_hash,
    get_unused_column_names,
    map_groups,
    assign_salt,
    write_shared_table,
    staging,
    text_size,
    assign_tiles,
    with_struct_fields,
)
from dipsift.llm.words import numbered_shingles, split_words

# Per-row overhead added to each text's size, to limit the number of very short texts in a block.
_ROW_BYTES = 256


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `threshold`.

    `recall` is the minimum probability of finding a matching pair. Deeper trees need more
    repetitions but pay off when millions of documents share much of their text. A task processes
    `task_rows` members of a node, or two blocks of about `block_bytes` of text. Larger groups are
    split, never truncated.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_depth: int = 10
    task_rows: int = 4096
    block_bytes: int = 2**19
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs`.

    Each document is represented by the distinct shingles of its full text; a text shorter than the
    shingle length forms a single shingle. component_id is the smallest doc_id in the connected
    component, and that document is kept. Null, empty and blank texts have no shingles and no
    matches. Matching uses only the text, so duplicate rows get the same result. A row with a null
    id is kept only if all ids in its group are null. Other columns are ignored, and empty input
    produces empty output.
    """
    with staging(docs.sparkSession, "near-duplicates") as stage:
        flagged = _flag_duplicates(docs, similarity, stage)
        return write_shared_table(
            flagged.drop("digest", "component"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Return the unmodified rows kept by `find_near_duplicates`, one per group in case of ties."""
    key_col, component_col, kept_col = temp_cols = get_unused_column_names(
        docs, "row", "component", "kept"
    )
    with staging(docs.sparkSession, "near-duplicates") as stage:
        grouped = _flag_duplicates(docs, similarity, stage).filter(
            "component IS NOT NULL"
        )
        counts = grouped.groupBy(
            _row_key(col("digest")).alias("row"), "component", "kept"
        ).count()
        keep_flags = write_shared_table(counts, "near-duplicate-verdicts")
    flag_lookup = hint_shuffle_hash(keep_flags.drop("count").toDF(*temp_cols))
    flagged = docs.join(flag_lookup, _row_key(_digest()) == col(key_col), "left")
    is_unique = col(component_col).isNull()
    if keep_flags.filter("kept AND count > 1").isEmpty():
        return flagged.filter(is_unique | col(kept_col)).drop(*temp_cols)
    representatives = flagged.filter(col(kept_col)).dropDuplicates([component_col])
    return flagged.filter(is_unique).union(representatives).drop(*temp_cols)


def _digest() -> Column:
    return unhex(sha2(to_utf8_bytes(col("text")), 256))


def _row_key(digest: Column) -> Column:
    """Build a null-safe join key that avoids the skew of joining duplicates on the digest alone."""
    return struct("doc_id", digest.alias("digest"))


def _flag_duplicates(
    docs: DataFrame, similarity: JaccardSearchConfig, stage: Stage
) -> DataFrame:
    """Return the `find_near_duplicates` rows plus `digest` and `component` (null if ungrouped)."""
    trees = plan_trees(
        similarity.threshold, similarity.recall, similarity.max_depth, similarity.seed
    )
    hashed_docs = docs.select("doc_id", "text", _digest().alias("digest"))
    with_signatures = with_struct_fields(
        hashed_docs, signature(col("text"), similarity.shingle_words, trees)
    )
    signatures = stage(with_signatures.drop("text"))
    sets = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "sketch", "nodes")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
        .withColumn("vertex", monotonically_increasing_id())
    )
    components = _find_set_components(hashed_docs, sets, trees, similarity, stage)
    members = stage(
        sets.join(components, "vertex", "left")
        .filter("n_copies > 1 OR component IS NOT NULL")
        .select("digest", "doc_id", coalesce("component", "vertex").alias("component"))
    )
    component_ids = stage(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    groups = stage(members.join(component_ids, "component").drop("doc_id"))
    return (
        signatures.select("digest", "doc_id", "n_shingles")
        .join(groups, "digest", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
    )


def _find_set_components(
    docs: DataFrame,
    sets: DataFrame,
    trees: TreeConfig,
    similarity: JaccardSearchConfig,
    stage: Stage,
) -> DataFrame:
    """Return the connected `component` of each `vertex` that has at least one edge."""

    def find_verified_edges(blocks: DataFrame) -> DataFrame:
        members = blocks.select("block", "component", "text")
        return map_groups(
            members,
            "block",
            partial(_verify_candidates, similarity),
            "a bigint, b bigint",
        )

    sketches = sets.select("vertex", "sketch")
    nodes = grow_trees(sets, trees, similarity.task_rows, stage)
    candidates = stage(
        _find_members_with_candidates(
            nodes, sketches, trees, similarity.task_rows, stage
        )
    )
    texts = stage(_texts_with_candidates(docs, sets, candidates, stage))
    blocks = _assign_blocks(texts, similarity.block_bytes, stage)
    edges = stage(find_verified_edges(blocks.withColumn("component", col("vertex"))))
    components = connected_components(edges, stage)

    assignments = stage(
        blocks.filter("cut = 0")
        .join(components, "vertex", "left")
        .select("vertex", "block", coalesce("component", "vertex").alias("component"))
    )
    cells = stage(
        _find_unresolved_cells(
            candidates.join(assignments, "vertex"), similarity.task_rows, stage
        )
    )
    if cells.isEmpty():
        return components
    pair_blocks = stage(
        map_groups(
            cells.join(sketches, "vertex"),
            "cell",
            partial(_assign_pair_blocks, trees),
            "vertex bigint, component bigint, block bigint",
        ).distinct()
    )
    cross_block_edges = stage(find_verified_edges(texts.join(pair_blocks, "vertex")))
    if cross_block_edges.isEmpty():
        return components
    return connected_components(cross_block_edges.union(components), stage)


def _find_members_with_candidates(
    nodes: DataFrame,
    sketches: DataFrame,
    trees: TreeConfig,
    task_rows: int,
    stage: Stage,
) -> DataFrame:
    """Return the members that have candidates within their node.

    `first` and `last` are the minimum and maximum vertex reachable through candidate pairs. If a
    node is still too large for one task at maximum depth, all its members count as candidates.
    """
    small_nodes = nodes.filter(col("n_members") <= task_rows).join(sketches, "vertex")
    cells = small_nodes.select(
        "node",
        "depth",
        "sketch",
        col("node").alias("cell"),
        col("vertex").alias("component"),
    )
    schema = "node bigint, vertex bigint, depth int, first bigint, last bigint"
    candidates = map_groups(
        cells, "cell", partial(_compute_candidate_bounds, trees), schema
    )
    oversized = nodes.filter(col("n_members") > task_rows).drop("n_members")
    if oversized.isEmpty():
        return candidates
    bounds = oversized.groupBy("node").agg(
        expr("min(vertex) first"), expr("max(vertex) last")
    )
    return candidates.unionByName(oversized.join(stage(bounds), "node"))


def _compute_candidate_bounds(trees: TreeConfig, members: pa.RecordBatch) -> dict:
    labels = np.arange(len(members))
    for first, second in candidate_pairs(members, trees):
        labels = merge_labels(labels, first, second)
    vertices = members["component"].to_numpy()
    first = min_by_label(vertices, labels)
    last = -min_by_label(-vertices, labels)
    rows = np.flatnonzero(first != last)
    return {
        "node": members["node"].take(rows),
        "vertex": vertices[rows],
        "depth": members["depth"].take(rows),
        "first": first[rows],
        "last": last[rows],
    }


def _texts_with_candidates(
    docs: DataFrame, sets: DataFrame, candidates: DataFrame, stage: Stage
) -> DataFrame:
    """Fetch each candidate's text and blocking keys (`homes`): its min and max reachable vertex."""
    blocking_keys = candidates.groupBy("vertex").agg(
        array(F.min("first"), F.max("last")).alias("homes")
    )
    row_key = _row_key(col("digest")).alias("row")
    key_lookup = stage(blocking_keys.join(sets.select("vertex", row_key), "vertex"))
    texts = docs.select(row_key, "text").join(hint_shuffle_hash(key_lookup), "row")
    return texts.select(
        "vertex", "homes", to_utf8_bytes(col("text")).alias("text")
    ).distinct()


def _assign_blocks(texts: DataFrame, block_bytes: int, stage: Stage) -> DataFrame:
    """Assign each text a `block` from its first blocking key, salting oversized groups.

    Oversized groups are also partitioned by the second blocking key with a different salt. The two
    partitionings overlap, which connects a near-duplicate group without comparing any block against
    all the others.
    """
    keyed = texts.select("vertex", "text", posexplode("homes").alias("cut", "home"))
    size = F.sum(text_size(col("text")) + _ROW_BYTES).alias("size")
    oversized = stage(
        keyed.groupBy("cut", "home").agg(size).filter(col("size") > block_bytes)
    )
    salt = assign_salt(col("vertex"), col("size"), block_bytes, col("cut"))
    return (
        keyed.join(oversized, ["cut", "home"], "left")
        .filter("cut = 0 OR size IS NOT NULL")
        .withColumn("block", xxhash64("cut", "home", salt))
    )


def _find_unresolved_cells(
    members: DataFrame, task_rows: int, stage: Stage
) -> DataFrame:
    """Assign a task-sized `cell` to members of nodes that span multiple blocks and components.

    Every unresolved pair includes an outlier: a member outside its node's largest component. An
    oversized node therefore only needs one cell per pair of member bucket and outlier bucket.
    """
    component_stats = members.groupBy("node", "component").agg(
        count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high")
    )
    node_stats = component_stats.groupBy("node").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
        max_by("component", "n").alias("largest"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    unresolved_nodes = stage(node_stats.filter("spans_blocks AND n_strays > 0"))
    member_tiles, outlier_tiles = assign_tiles(
        "node", "vertex", "n_members", "n_strays", task_rows
    )
    is_outlier = col("component") != col("largest")
    cells = when(is_outlier, array_union(member_tiles, outlier_tiles)).otherwise(
        member_tiles
    )
    return members.join(unresolved_nodes, "node").select(
        explode(cells).alias("cell"), "node", "depth", "vertex", "component", "block"
    )


def _assign_pair_blocks(trees: TreeConfig, members: pa.RecordBatch) -> dict:
    """Emit both vertices of each unresolved pair, once per `block` derived from their two blocks."""
    ids, blocks = np.unique(members["block"].to_numpy(), return_inverse=True)
    row_block_keys = set()
    for first, second in candidate_pairs(members, trees):
        rows = np.concatenate([first, second])
        other_rows = np.concatenate([second, first])
        is_cross_block = blocks[rows] != blocks[other_rows]
        row_block_keys.update(
            (rows * len(ids) + blocks[other_rows])[is_cross_block].tolist()
        )
    rows, other_blocks = np.divmod(np.fromiter(row_block_keys, np.int64), len(ids))
    return {
        "vertex": members["vertex"].take(rows),
        "component": members["component"].take(rows),
        "block": mix(*np.sort([ids[blocks[rows]], ids[other_blocks]], axis=0)).view(
            np.int64
        ),
    }


def _verify_candidates(
    similarity: JaccardSearchConfig, members: pa.RecordBatch
) -> dict:
    """Compare full shingle sets within each block and return edges between matching components."""
    threshold = Fraction(similarity.threshold).limit_denominator()
    components = members["component"].to_numpy()
    merged = components.copy()
    for start, stop in pairwise(
        [*run_starts(members["block"].to_numpy()), len(members)]
    ):
        sets = numbered_shingles(
            split_words(members["text"][start:stop]), similarity.shingle_words
        )
        block_components = components[start:stop]
        merged[start:stop] = min_by_label(
            block_components, _merge_similar(sets, block_components, threshold)
        )
    changed = merged != components
    return {"a": components[changed], "b": merged[changed]}


def _merge_similar(
    sets: list[np.ndarray], components: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge similar sets and label each with the smallest index in its connected component."""
    _, first_indices, inverse = np.unique(
        components, return_index=True, return_inverse=True
    )
    labels = first_indices[inverse]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    starts = offsets(sizes)
    in_current_set = np.zeros(shingles.max() + 1, bool)

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * threshold.denominator >= union * threshold.numerator

    for row in range(1, len(sets)):
        size, prev_sizes = sizes[row], sizes[:row]
        can_match = meets_threshold(
            np.minimum(prev_sizes, size), np.maximum(prev_sizes, size)
        )
        candidates = np.flatnonzero(can_match & (labels[:row] != labels[row]))
        in_current_set[sets[row]] = True
        intersection = run_sums(
            in_current_set[
                shingles[concat_ranges(starts[candidates], sizes[candidates])]
            ],
            sizes[candidates],
        )
        in_current_set[sets[row]] = False
        matches = candidates[
            meets_threshold(intersection, size + sizes[candidates] - intersection)
        ]
        labels = merge_labels(labels, np.full_like(matches, row), matches)
    return labels
