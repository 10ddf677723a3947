import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from acrewatt.llm.histogram_sort import find_split_points
from acrewatt.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_are_intact,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_records


def shard_sizes(rows: list[dict]) -> Counter:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
        assert row["size"] == len((row["text"] or "").encode()) + 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_split_points_match_full_sort_at_zero_tolerance(spark):
    rng = random.Random(0)
    leading_keys = [-(2**63), 0, 1, 2, 2**40, 2**63 - 1]
    rows = sorted(
        (rng.choice(leading_keys), i**7, rng.randint(1, 99)) for i in range(-250, 250)
    )
    byte_offsets = [0, *accumulate(size for _, _, size in rows)]
    targets = [
        0,
        byte_offsets[-1],
        *(rng.uniform(0, byte_offsets[-1]) for _ in range(12)),
    ]
    keys_df = table(spark, "a bigint, b bigint, size bigint", rows)
    for target, split in zip(
        targets,
        find_split_points(keys_df, ["a", "b"], "size", [(t, 0) for t in targets]),
        strict=True,
    ):
        assert (
            split.bytes
            == byte_offsets[split.rows]
            == min(byte_offsets, key=lambda offset: abs(offset - target))
        )
        assert split.rows == sum(
            split.key is None or row[:2] < split.key for row in rows
        )


@pytest.mark.parametrize("range_bytes", [2**25, 9000])
def test_shards_are_balanced_with_duplicate_texts(spark, range_bytes):
    texts = [
        generate_text(20, 0) if i % 3 == 0 else generate_text(i % 40, i)
        for i in range(3000)
    ]
    rows = collect_records(
        assign_shards(documents(spark, texts), 7, range_bytes=range_bytes)
    )
    sizes = shard_sizes(rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(3000)) and sorted(
        sizes
    ) == list(range(7))
    assert all(
        abs(size - sizes.total() / 7) <= max(row["size"] for row in rows)
        for size in sizes.values()
    )


def test_shards_are_balanced_with_identical_rows(spark):
    input_rows = [
        (None, generate_text(20, 0)) if i % 3 == 0 else (i, generate_text(20, i))
        for i in range(3000)
    ]
    rows = collect_records(
        assign_shards(table(spark, "documents", input_rows), 12, range_bytes=9000)
    )
    sizes = shard_sizes(rows)
    assert (
        Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
        and len(sizes) == 12
    )
    assert all(
        abs(size - sizes.total() / 12) <= max(row["size"] for row in rows)
        for size in sizes.values()
    )


def test_duplicate_texts_are_colocated_when_tolerance_allows(spark):
    docs_df = documents(spark, [f"text {i % 500}" for i in range(2000)])
    rows = collect_records(assign_shards(docs_df, 5, tolerance=0.01))
    assert len({(row["text"], row["shard"]) for row in rows}) == 500


def test_shards_follow_custom_sort_order_with_single_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(1000).selectExpr("id AS doc_id", "'ab' AS text"),
        4,
        ["doc_id"],
        range_bytes=999,
    )
    assert all(
        (row["shard"], row["slot"]) == divmod(row["doc_id"], 250)
        for row in collect_records(sharded_df)
    )
    assert (
        executed_plan(sharded_df).split("== Initial Plan ==")[0].count("Exchange") == 1
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        *[(50, "again")] * 30,
    ]
    rows = collect_records(
        write_shards(
            with_conflicting_columns(table(spark, "documents", input_rows)),
            24,
            str(tmp_path / "shards"),
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert shard_sizes(rows).keys() <= set(
        range(24)
    ) and conflicting_columns_are_intact(rows)
