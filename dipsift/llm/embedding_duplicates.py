"""Near-duplicate embedding detection by cosine similarity, using an inverted multi-index.

Identical vectors are first deduplicated into one vertex. Each vertex is then replicated to the
cells it probes and compared in double precision with the vectors indexed there, skipping those in
its own core. Oversized cells are split into tiles of bounded size. Each tile emits one row per
linked vertex rather than one per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    inline_outer,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from dipsift.llm.arrays import list_array, run_starts, sliced_udf, struct_array
from dipsift.llm.components import connected_components, min_by_label, merge_labels
from dipsift.llm.cores import Cores, find_cores
from dipsift.llm.multi_index import (
    MultiIndex,
    normalize_vectors,
    fit_multi_index,
    is_candidate_pair,
    rescale_vectors,
    split_row_blocks,
    probes_home_cell,
)
from dipsift.llm.tables import (
    Stage,
    bounded_sample,
    map_groups,
    write_shared_table,
    staging,
    assign_tiles,
    with_struct_fields,
)
from dipsift.operators.partials import add_sums, reduce_batches

_ROUNDING = 1e-12


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine reaches `threshold`, at a target `recall`.

    Codebooks are fitted on at most `max_sample` vectors, targeting `cell_rows` rows per cell. Recall
    is measured by comparing `n_queries` sampled vectors against all rows. Each tile holds
    `tile_rows` rows per side.
    """

    threshold: float = 0.9
    recall: float = 0.99
    max_sample: int = 20_000
    n_queries: int = 1000
    cell_rows: int = 1024
    tile_rows: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """The duplicate groups, the fitted index, and the link counts used to measure recall.

    The counts cover the queries' links outside cores: `n_true_links` as found by brute force, and
    `n_found_links` as found by the index.
    """

    groups: DataFrame
    index: MultiIndex | None = None
    n_true_links: int = 0
    n_found_links: int = 0


def find_embedding_duplicates(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> EmbeddingDuplicates:
    """Group near-duplicate embeddings and mark the one to keep in each group.

    `groups` has one row per input row: vec_id, n_links, component_id and kept. n_links counts the
    other directly linked rows, including identical vectors and duplicate rows. component_id is the
    smallest vec_id in the connected component, and that vector is kept. A row with a null ID is
    kept only if all IDs in its group are null.

    An `embedding` that is null, empty or zero, or contains a null or non-finite value, has no links.
    Vectors of different dimensions are never linked, and the recall target applies to the most
    common dimension. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < config.threshold <= 1 and 0 < config.recall <= 1):
        raise ValueError("threshold and recall must lie in (0, 1]")
    input_df = vectors.select("vec_id", "embedding")
    with staging(vectors.sparkSession, "embedding-duplicates") as stage:
        distinct_df = stage(
            input_df.filter(_is_finite_nonzero(col("embedding")))
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("n_copies"))
            .withColumn("vertex", monotonically_increasing_id())
        )
        (dim,) = distinct_df.agg(mode(size("embedding"), deterministic=True)).first()
        if dim is None:
            unlinked_df = input_df.withColumns(
                {"n_links": lit(None), "component_id": lit(None)}
            )
            return EmbeddingDuplicates(_format_results(unlinked_df))
        same_dim_df = distinct_df.filter(size("embedding") == dim).select(
            "vertex", "embedding"
        )
        sample = bounded_sample(same_dim_df, config.max_sample, "embedding").toArrow()
        cores = find_cores(
            _to_matrix(sample["embedding"].combine_chunks()), config.threshold
        )
        index, n_true, n_found = _build_calibrated_index(
            same_dim_df, sample, cores, config
        )
        assigned_df = stage(_place(distinct_df, index, cores, dim))
        matches_df = stage(
            _search_cells(assigned_df, config, stage).union(
                _search_within_cores(assigned_df, stage)
            )
        )
        labelled_df = input_df.join(
            stage(_label_vertices(distinct_df, matches_df, stage)), "embedding", "left"
        )
        groups = write_shared_table(_format_results(labelled_df), "vector-groups")
    return EmbeddingDuplicates(groups, index, n_true, n_found)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _build_calibrated_index(
    vectors: DataFrame, sample: pa.Table, cores: Cores, config: CosineSearchConfig
) -> tuple[MultiIndex, int, int]:
    """Return an index that meets the recall target, plus the queries' true and found link counts."""
    matrix = _to_matrix(sample["embedding"].combine_chunks())
    n_cells = max(16, vectors.count() // config.cell_rows)
    index = fit_multi_index(
        matrix, n_cells, config.threshold, config.recall, config.seed
    )
    queries = matrix[: config.n_queries]
    query_vertices = sample["vertex"].to_numpy()[: config.n_queries]

    def count_links(batch: pa.RecordBatch) -> tuple[int, int]:
        rows = _to_matrix(batch["embedding"])
        vertices = batch["vertex"].to_numpy()
        row_probes = index.probes(rows)
        query_probes = index.probes(queries)
        row_cores = cores.of(rows)
        query_cores = cores.of(queries)
        n_true = n_found = 0
        for row_idx, query_idx in _find_similar_pairs(rows, queries, config.threshold):
            is_link = vertices[row_idx] != query_vertices[query_idx]
            is_link &= (row_cores[row_idx] == 0) | (
                row_cores[row_idx] != query_cores[query_idx]
            )
            n_true += is_link.sum()
            n_found += (
                is_link
                & is_candidate_pair(row_probes[row_idx], query_probes[query_idx])
            ).sum()
        return n_true, n_found

    while True:
        n_true, n_found = map(int, reduce_batches(vectors, count_links, add_sums))
        if n_found >= config.recall * n_true:
            return index, n_true, n_found
        index = index.widened()


def _place(
    distinct_df: DataFrame, index: MultiIndex, cores: Cores, dim: int
) -> DataFrame:
    """Assign each vertex its `core` and the cells it `probes`, home cell first."""

    def assign_probes_and_core(embeddings: pa.Array) -> pa.Array:
        vectors = _to_matrix(embeddings)
        probes = list_array(
            index.probes(vectors).ravel(), np.full(len(embeddings), index.n_probes)
        )
        return struct_array(probes=probes, core=cores.of(vectors))

    # Pad or truncate vectors for cell assignment only; comparisons use the original vectors.
    resized = F.slice(concat("embedding", array_repeat(lit(0.0), dim)), 1, dim)
    assignments = sliced_udf(
        assign_probes_and_core,
        "probes array<int>, core int",
        weigh=pc.list_value_length,
    )(resized)
    core = when(size("embedding") == dim, col("core")).otherwise(0)
    return with_struct_fields(distinct_df.drop("vec_id"), assignments).withColumn(
        "core", core
    )


def _search_cells(
    assigned_df: DataFrame, config: CosineSearchConfig, stage: Stage
) -> DataFrame:
    """Return `n_links` and the smallest reachable vertex (`least`) per tile and linked `vertex`.

    A `house` is a sub-partition of the vectors indexed in a cell: one per core, plus one for
    vectors without a core.
    """
    probes_df = assigned_df.select(
        "*", posexplode("probes").alias("rank", "probe")
    ).withColumn("cell", xxhash64(size("embedding"), "probe"))
    partitioned_df = (
        probes_df.join(
            stage(_find_oversized_cells(probes_df, config.tile_rows)), "cell", "left"
        )
        .select("*", inline_outer("houses"))
        .withColumn("house_core", coalesce("house_core", lit(0)))
        .withColumn("house", xxhash64("cell", "house_core"))
    )
    indexed_df = partitioned_df.filter("rank = 0 AND core = house_core")
    query_df = partitioned_df.filter("core = 0 OR core != house_core")

    def explode_tiles(df: DataFrame, tiles: Column, is_indexed: bool) -> DataFrame:
        # The query side only needs its first probe, which is its home cell.
        probes = (
            col("probes") if is_indexed else F.slice("probes", 1, 1).alias("probes")
        )
        side_flag = lit(is_indexed).alias("is_resident")
        tile = explode(tiles).alias("tile")
        return df.select("vertex", "n_copies", "embedding", probes, side_flag, tile)

    indexed_tiles, query_tiles = assign_tiles(
        "house", "vertex", "n_residents", "n_visitors", config.tile_rows
    )
    members = explode_tiles(indexed_df, indexed_tiles, True).union(
        explode_tiles(query_df, query_tiles, False)
    )
    schema = "vertex bigint, n_links bigint, least bigint"
    return map_groups(
        members, "tile", partial(_verify_candidates, config.threshold), schema
    )


def _find_oversized_cells(probes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return cells that need multiple tiles, with their per-core sub-partition sizes (`houses`)."""
    core_counts = probes_df.groupBy("cell", col("core").alias("house_core")).agg(
        count_if(col("rank") == 0).alias("n_residents"), count("*").alias("n_stays")
    )
    n_queries = expr(
        "sum(n_stays) OVER (PARTITION BY cell) - if(house_core > 0, n_stays, 0)"
    )
    return (
        core_counts.withColumn("n_visitors", n_queries)
        .filter("n_residents > 0")
        .groupBy("cell")
        .agg(
            collect_list(struct("house_core", "n_residents", "n_visitors")).alias(
                "houses"
            )
        )
        .filter(
            f"exists(houses, house -> house.house_core > 0 OR house.n_visitors > {tile_rows})"
        )
    )


def _search_within_cores(assigned_df: DataFrame, stage: Stage) -> DataFrame:
    """Count the links within each core, returning rows in the same layout as `_search_cells`."""
    members = assigned_df.filter("core > 0")
    totals = members.groupBy("core").agg(
        expr("sum(n_copies) n"), expr("min(vertex) least")
    )
    return members.join(stage(totals), "core").selectExpr(
        "vertex", "n - n_copies", "least"
    )


def _verify_candidates(threshold: float, members: pa.RecordBatch) -> dict:
    vertices = members["vertex"].to_numpy()
    n_copies = members["n_copies"].to_numpy()
    is_indexed = members["is_resident"].to_numpy(zero_copy_only=False)
    home_cells = pc.list_element(members["probes"], 0).to_numpy()[:, None]
    labels = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for start, stop in pairwise(
        [*run_starts(members["tile"].to_numpy()), len(members)]
    ):
        vectors = _to_matrix(members["embedding"][start:stop])
        indexed_mask = is_indexed[start:stop]
        query_rows = start + np.flatnonzero(~indexed_mask)
        indexed_rows = start + np.flatnonzero(indexed_mask)
        if not len(indexed_rows):
            continue
        probes = _to_matrix(members["probes"].take(indexed_rows))
        for query_idx, match_idx in _find_similar_pairs(
            vectors[~indexed_mask], vectors[indexed_mask], threshold
        ):
            src = query_rows[query_idx]
            dst = indexed_rows[match_idx]
            # Vectors that probe each other's home cells match twice, so deduplicate the pair.
            keep_mask = (vertices[src] < vertices[dst]) | ~probes_home_cell(
                probes[match_idx], home_cells[src]
            )
            src, dst = src[keep_mask], dst[keep_mask]
            np.add.at(n_links, src, n_copies[dst])
            np.add.at(n_links, dst, n_copies[src])
            labels = merge_labels(labels, src, dst)
    columns = {
        "vertex": vertices,
        "n_links": n_links,
        "least": min_by_label(vertices, labels),
    }
    return {name: values[n_links > 0] for name, values in columns.items()}


def _find_similar_pairs(
    first: np.ndarray, second: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield blocks of row index pairs whose cosine similarity is at least the threshold."""
    first_units = normalize_vectors(first)
    second_units = normalize_vectors(second)
    for rows in split_row_blocks(np.arange(len(first)), len(second)):
        cosines = first_units[rows] @ second_units.T
        row_idx, col_idx = np.nonzero(cosines >= threshold - _ROUNDING)
        is_link = cosines[row_idx, col_idx] >= threshold + _ROUNDING
        # Normalisation adds rounding error, so recheck borderline pairs on the original vectors.
        left = rescale_vectors(first[rows[row_idx[~is_link]]])
        right = rescale_vectors(second[col_idx[~is_link]])
        norms = np.sqrt(np.vecdot(left, left) * np.vecdot(right, right))
        is_link[~is_link] = np.vecdot(left, right) / norms >= threshold
        yield rows[row_idx[is_link]], col_idx[is_link]


def _label_vertices(
    distinct_df: DataFrame, matches_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return n_links and component_id for each `embedding` with a link or an exact duplicate."""
    components = connected_components(
        matches_df.selectExpr("vertex AS a", "least AS b"), stage
    )
    degrees = matches_df.groupBy("vertex").agg(F.sum("n_links").alias("n_others"))
    members = stage(
        distinct_df.join(stage(degrees.join(components, "vertex")), "vertex", "left")
        .withColumn("n_links", expr("coalesce(n_others, 0) + n_copies - 1"))
        .filter("n_links > 0")
        .selectExpr(
            "embedding", "vec_id", "n_links", "coalesce(component, vertex) AS component"
        )
    )
    component_ids = stage(
        members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    return members.join(component_ids, "component").drop("component", "vec_id")


def _format_results(labelled_df: DataFrame) -> DataFrame:
    component_id = coalesce("component_id", "vec_id")
    return labelled_df.select(
        "vec_id",
        coalesce("n_links", lit(0)).cast("bigint").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
