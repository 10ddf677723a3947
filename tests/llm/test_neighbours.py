import numpy as np
import pytest

from acrewatt.llm.hnsw import NO_NODE, build_graph
from acrewatt.llm.neighbours import (
    build_index,
    choose_probes,
    measure_recall,
    search_index,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, keyed


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_layers_shrink_and_link_only_within_layer():
    graph = build_graph(
        units(np.random.default_rng(0).normal(size=(1500, 8))).astype(np.float32),
        degree=6,
        beam=30,
    )
    assert len(graph.layer_sizes) > 2 and 150 < graph.layer_sizes[1] < 350
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level)):
            links = row[row != NO_NODE].tolist()
            assert (
                len(set(links)) == len(links) >= min(1, size - 1)
                and node not in links
                and row.max() < size
            )


@pytest.mark.parametrize("spread", [None, 0.05])
def test_recall_against_brute_force(spark, tmp_path, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    if spread:
        vectors = (
            spread * vectors + rng.normal(size=(20, 48))[rng.integers(20, size=6000)]
        )
    vectors = vectors.astype(np.float32)
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    build_index(embeddings_df, shard_rows=2500).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (3, 6000)

    results = keyed(
        search_index(index_df, embeddings_df.filter("vec_id % 20 = 0")),
        "query_id",
        "rank",
    )
    unit_vectors = units(vectors.astype(float))
    hits = 0
    for query_id in range(0, 6000, 20):
        cosines = unit_vectors @ unit_vectors[query_id]
        ids = [results[query_id, rank]["vec_id"] for rank in range(1, 6)]
        scores = [results[query_id, rank]["score"] for rank in range(1, 6)]
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(cosines[ids], abs=1e-14)
        )
        hits += len({*np.argsort(-cosines)[1:6]} & {*ids})
    assert len(results) == 1500 and hits / 1500 >= 0.97


def test_measure_recall_matches_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(800, 24)).astype(np.float32)
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, degree=2, beam=4, shard_rows=400)
    queries_df = embeddings_df.filter("vec_id < 60")
    results_df = search_index(index_df, queries_df, beam=1)
    unit_vectors = units(vectors.astype(float))
    hits = sum(
        row.vec_id in np.argsort(-unit_vectors @ unit_vectors[row.query_id])[1:6]
        for row in results_df.collect()
    )
    assert 0 < hits < 280 and measure_recall(
        index_df, queries_df, results_df
    ) == pytest.approx(hits / 300)
    assert measure_recall(index_df, queries_df.filter("vec_id < 0"), results_df) == 1


def test_search_results_are_independent_of_block_size(spark):
    embeddings_df = table(
        spark,
        "embeddings",
        enumerate(np.random.default_rng(4).normal(size=(1200, 6)).tolist()),
    )
    index_df = build_index(embeddings_df, shard_rows=20)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert_same_rows(
        search_index(index_df, queries_df, block_rows=20),
        search_index(index_df, queries_df),
    )


@pytest.mark.parametrize(
    "spread, least_probes, most_probes", [(0.3, 1, 3), (100, 12, 24)]
)
def test_probe_count_adapts_to_cluster_spread(
    spark, tmp_path, spread, least_probes, most_probes
):
    rng = np.random.default_rng(5)
    vectors = (
        spread * rng.normal(size=(4000, 32))
        + rng.normal(size=(60, 32))[rng.integers(60, size=4000)]
    )
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    build_index(embeddings_df, region_rows=170).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    assert index_df.selectExpr(
        "count(DISTINCT region) > 20", "sum(size(ids))"
    ).first() == (True, 4000)
    assert least_probes <= choose_probes(index_df, queries_df) <= most_probes

    ground_truth = np.argsort(-vectors[::4] @ units(vectors).T, axis=1)[:, 1:6]
    results = search_index(index_df, queries_df).collect()
    assert (
        len(results) == 5000
        and np.mean([row.vec_id in ground_truth[row.query_id // 4] for row in results])
        >= 0.97
    )


def test_dense_regions_are_split_and_sparse_regions_do_not_truncate_results(spark):
    rng = np.random.default_rng(6)
    vectors = [
        *rng.normal(size=(400, 4)).tolist(),
        *[[1, 2, 3, 4]] * 300,
        *rng.normal(size=(200, 3)).tolist(),
    ]
    embeddings_df = table(spark, "embeddings", enumerate([*vectors, [1, 0], [0, 1]]))
    index_df = build_index(embeddings_df, shard_rows=50, region_rows=10)
    assert index_df.selectExpr("max(size(ids)) < 75", "sum(size(ids))").first() == (
        True,
        902,
    )
    results_df = search_index(
        index_df, embeddings_df.filter("vec_id % 100 = 0"), count=150, probes=1
    )
    assert dict(results_df.groupBy("query_id").count().collect()) == {
        **dict.fromkeys(range(0, 900, 100), 150),
        900: 1,
    }


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    results = keyed(
        search_index(
            build_index(embeddings_df, shard_rows=300),
            embeddings_df.filter("vec_id IN (3, 600)"),
        ),
        "query_id",
        "rank",
    )
    assert [results[3, rank]["vec_id"] for rank in range(1, 6)] == [0, 6, 9, 12, 15]
    assert [results[600, rank]["vec_id"] for rank in range(1, 6)] == [0, 3, 6, 9, 12]


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0]),
        (2, [-1e-200, 0]),
        (3, [1, 1, 1]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [np.nan, 1]),
        (9, [np.inf, 1]),
        (None, [1, 0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spark, "vec_id bigint, embedding array<double>", valid_rows + invalid_rows
        )
    )
    results_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id <> 1 AND vec_id <> 2")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 2, -1.0),
    ]
