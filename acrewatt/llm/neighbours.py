"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard and merging results.

Input rows have `vec_id` and `embedding` columns. A row is skipped if its id is null, or if its embedding is
null, empty, all zeros or has a null or non-finite component. Only vectors of the same dimension are compared.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.batches import to_list_array, counts_to_offsets, ragged_indices
from acrewatt.llm.columns import with_lookup_column
from acrewatt.llm.hnsw import NO_NODE, HnswGraph, build_graph
from acrewatt.llm.vector_regions import SAMPLE_ROWS, Regions
from acrewatt.llm.vectors import (
    to_matrix,
    cosine_similarities,
    rescale_vectors,
    units,
    filter_valid_vectors,
)
from acrewatt.operators.keyed import (
    broadcast_if_small,
    spread,
    get_num_partitions,
    top_n_per_key,
)
from acrewatt.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Target number of vectors per shard, and per shard group or query block.
SHARD_ROWS = 4096
BLOCK_ROWS = 32_768

# Limit on total vector components, which lowers the row targets above for high-dimensional vectors.
_MAX_COMPONENTS = 2**21

# Average number of vectors per region. Each region is split into as many shards as needed.
REGION_ROWS = 8192

# Probe tuning: the fraction of true neighbours the probed regions must cover, and the query sample size.
COVERAGE = 0.99
_SAMPLE_QUERIES = 512

# Cosine similarities within this tolerance are treated as ties.
_ROUNDING_TOLERANCE = 1e-12

_GROUPS_PER_TASK = 2
_QUERY_BATCH_SIZE = 256
_INDEX_SCHEMA = """region bigint, shard bigint, dimensions int, centre array<float>, vectors array<double>,
    id_counts array<bigint>, ids array<bigint>, layer_sizes array<bigint>, neighbours array<int>"""
_RESULT_SCHEMA = "query_id bigint, probe int, vec_id bigint, score double"

# Maps (shard graph, shard vectors, query vectors) to the candidate nodes to score for each query.
_SearchFn = Callable[[HnswGraph, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    beam: int = 64,
    shard_rows: int = SHARD_ROWS,
    region_rows: int = REGION_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Index all valid vectors, returning one row of flat arrays per shard that can be written to Parquet.

    Each vector is assigned to the region with the nearest centroid (`centre`). Centroids are fitted on at most
    about `sample_rows` vectors. Regions are hash-partitioned into shards, so a skewed region just gets more
    shards. Identical vectors within a shard share a node, and `id_counts` gives the number of `ids` per node.
    Duplicate rows are dropped. Each node links to `degree` of the `beam` nearest candidates found for it.
    """
    if degree < 2:
        raise ValueError("A node must link to at least two others.")
    valid_df = filter_valid_vectors(vectors)
    regions = Regions.fit(valid_df, region_rows, sample_rows)

    def build_shard(shard: pa.Table) -> pa.Table:
        unique_vectors, node_indices = np.unique(
            to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_indices = np.argsort(order)[node_indices.ravel()]
        ids = shard["vec_id"].to_numpy()
        graph = build_graph(units(unique_vectors[order]), degree, beam)
        arrays = {
            "centre": regions.centre(shard["region"][0].as_py()),
            "vectors": unique_vectors[order],
            "id_counts": np.bincount(node_indices),
            "ids": ids[np.lexsort((ids, node_indices))],
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
        }
        list_columns = {
            name: to_list_array(values, np.array([values.size]))
            for name, values in arrays.items()
        }
        metadata = {
            "region": shard["region"][:1],
            "shard": shard["part"][:1],
            "dimensions": shard["dimensions"][:1],
        }
        return pa.table(metadata | list_columns)

    assigned_df = _assign_region_partitions(
        regions.place(valid_df.distinct()), shard_rows
    )
    return checkpoint(
        spread(assigned_df, "region", "part")
        .groupBy("region", "part")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    beam: int = 96,
    probes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `count` neighbours found per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the
    smaller id. Vectors with the query's own id are excluded. A wider `beam` is slower but improves recall.
    Queries with the same id are ranked together.

    Each query searches all shards of its `probes` nearest regions; the default comes from `choose_probes`.
    Additional regions are probed if those contain too few vectors to fill the result.

    A task loads one shard group and one query block at a time, each of about `block_rows` vectors. Queries
    are therefore replicated per group rather than per shard, and a group's results are merged before the shuffle.
    """

    def search_graph(graph: HnswGraph, _: np.ndarray, asked: np.ndarray) -> np.ndarray:
        return graph.search(units(asked), max(beam, count + 1))

    regions = Regions.of_index(index)
    probes = probes or _choose_probes(index, regions, queries, count, COVERAGE)
    log.info("Each query visits %d of %d regions", probes, regions.count)
    return _nearest(
        index, regions, queries, count, search_graph, probes, block_rows
    ).drop("probe")


def choose_probes(
    index: DataFrame, queries: DataFrame, count: int = 5, coverage: float = COVERAGE
) -> int:
    """Estimate how many regions to probe to cover a `coverage` fraction of the true top `count` neighbours.

    Runs an exact search over the whole index for a random sample of queries. Clustered vectors need only
    a few regions, while uniformly distributed vectors need nearly all of them.
    """
    return _choose_probes(index, Regions.of_index(index), queries, count, coverage)


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, count: int = 5
) -> float:
    """Return recall at `count` for the `results` of `search_index`, or 1 if there are no true neighbours.

    Queries are compared with every indexed vector, so use a sample when tuning the beam width. A result
    that ties with the last true neighbour counts as a hit.
    """
    exact_df = _exact_nearest_neighbours(index, Regions.of_index(index), queries, count)
    thresholds_df = exact_df.groupBy("query_id").agg(
        F.count("*").alias("wanted"),
        (F.min("score") - _ROUNDING_TOLERANCE).alias("bar"),
    )
    scores_df = results.filter(F.col("rank") <= count).select("query_id", "score")
    grouped = thresholds_df.join(scores_df, "query_id", "left").groupBy(
        "query_id", "wanted"
    )
    hits_df = grouped.agg(F.expr("count_if(score >= bar) AS hits"))
    return hits_df.agg(F.expr("coalesce(sum(hits) / sum(wanted), 1D)")).first()[0]


def _choose_probes(
    index: DataFrame, regions: Regions, queries: DataFrame, count: int, coverage: float
) -> int:
    if regions.count == 1:
        return 1
    sample_df = (
        filter_valid_vectors(queries)
        .distinct()
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(_SAMPLE_QUERIES)
    )
    required_probes = F.expr(
        f"percentile_disc({coverage}) WITHIN GROUP (ORDER BY probe + 1)"
    )
    return int(
        _exact_nearest_neighbours(index, regions, sample_df, count)
        .agg(required_probes)
        .first()[0]
        or 1
    )


def _exact_nearest_neighbours(
    index: DataFrame, regions: Regions, queries: DataFrame, count: int
) -> DataFrame:
    return _nearest(
        index,
        regions,
        queries,
        count,
        partial(_brute_force_search, count=count),
        regions.count,
        BLOCK_ROWS,
    )


def _brute_force_search(
    _: HnswGraph, vectors: np.ndarray, asked: np.ndarray, count: int
) -> np.ndarray:
    negated_scores = -(asked @ vectors.T) / np.linalg.norm(vectors, axis=1)
    return np.argpartition(negated_scores, min(count, len(vectors) - 1), axis=1)[
        :, : count + 1
    ]


def _nearest(
    index: DataFrame,
    regions: Regions,
    queries: DataFrame,
    count: int,
    search_fn: _SearchFn,
    probes: int,
    block_rows: int,
) -> DataFrame:
    def search_group(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        shard_results = [
            _search_shard(shards.slice(row, 1), query_block, count, search_fn)
            for row in range(len(shards))
        ]
        return pa.Table.from_batches(chain.from_iterable(shard_results))

    shards_df = _assign_shard_groups(
        index, block_rows, _GROUPS_PER_TASK * get_num_partitions(index) // regions.count
    )
    routed_df = _assign_region_partitions(
        regions.place(filter_valid_vectors(queries).distinct(), probes, count + 1),
        block_rows,
    )
    shard_groups = shards_df.join(
        broadcast_if_small(routed_df.select("region", "part").distinct()), "region"
    )
    query_blocks = routed_df.join(
        broadcast_if_small(shards_df.select("region", "group").distinct()), "region"
    )
    keys = "region", "group", "part"
    shard_groups, query_blocks = (
        spread(df.toDF(*df.columns), *keys).groupBy(*keys)
        for df in (shard_groups, query_blocks)
    )
    candidates_df = shard_groups.cogroup(query_blocks).applyInArrow(
        search_group, _RESULT_SCHEMA
    )
    nearest_df = top_n_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return nearest_df.select("query_id", "rank", "vec_id", "score", "probe")


def _assign_shard_groups(index: DataFrame, max_rows: int, min_groups: int) -> DataFrame:
    """Add each shard's `group` within its region. Shards share a group only if the region has over `min_groups` shards."""
    required_groups_sql = f"ceil(sum(size(ids)) / {max_rows}), ceil(sum(size(vectors)) / {_MAX_COMPONENTS})"
    group_counts_df = index.groupBy("region").agg(
        F.expr(f"greatest({required_groups_sql}, {min_groups})")
    )
    return (
        with_lookup_column(index, "groups", "region", group_counts_df)
        .withColumn("group", F.expr("shard % groups"))
        .drop("groups")
    )


def _assign_region_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Add `part`, each row's zero-based hash partition within its region.

    The input is checkpointed first because floating-point rounding on another CPU could assign a vector
    between two centroids to a different region on recomputation.
    """
    df = checkpoint(df)
    num_parts = F.expr(
        f"ceil(count(*) / least({max_rows}, {_MAX_COMPONENTS} / max(dimensions)))"
    )
    with_counts_df = with_lookup_column(
        df, "parts", "region", df.groupBy("region").agg(num_parts)
    )
    return with_counts_df.withColumn(
        "part", F.expr("pmod(xxhash64(vec_id, embedding), parts)")
    ).drop("parts")


def _search_shard(
    shard: pa.Table, query_block: pa.Table, count: int, search_fn: _SearchFn
) -> Iterator[pa.RecordBatch]:
    def read_array(name: str) -> np.ndarray:
        return pc.list_flatten(shard[name]).to_numpy()

    ids = read_array("ids")
    id_counts = read_array("id_counts")
    vectors = rescale_vectors(read_array("vectors").reshape(len(id_counts), -1))
    id_offsets = counts_to_offsets(id_counts)
    graph = HnswGraph(
        units(vectors), read_array("layer_sizes"), read_array("neighbours")
    )
    for batch in query_block.to_batches(_QUERY_BATCH_SIZE):
        query_ids, query_vectors = batch["vec_id"].to_numpy(), rescale_vectors(
            to_matrix(batch["embedding"])
        )
        nodes = search_fn(graph, vectors, query_vectors)
        node_scores = np.column_stack(
            [cosine_similarities(query_vectors, vectors[column]) for column in nodes.T]
        )

        # Take one extra id per node, since one may be a self-match.
        hit_idx, id_idx = ragged_indices(
            np.where(
                nodes == NO_NODE, 0, np.minimum(id_counts[nodes], count + 1)
            ).ravel()
        )
        query_idx = hit_idx // nodes.shape[1]
        vec_ids = ids[id_offsets[nodes.ravel()[hit_idx]] + id_idx]
        scores = node_scores.ravel()[hit_idx]
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[(vec_ids != query_ids[query_idx])[order]]
        top_k = order[ragged_indices(np.bincount(query_idx[order]))[1] < count]
        query_columns = {
            "query_id": query_ids[query_idx[top_k]],
            "probe": batch["probe"].take(query_idx[top_k]),
        }
        yield pa.record_batch(
            {**query_columns, "vec_id": vec_ids[top_k], "score": scores[top_k]}
        )
