import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from acrewatt.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from acrewatt.llm.probminhash import (
    draw_arrivals,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bound,
    weighted_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_are_intact,
    documents,
    replace_words,
    generate_text,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import collect_records

REPEATED_LINE = generate_text(12, seed=1) + " "
REPETITIVE_TEXTS = [
    REPEATED_LINE * 9 + generate_text(40, 2),
    REPEATED_LINE * 2 + generate_text(40, 2),
    REPEATED_LINE * 30 + generate_text(25, 3),
    generate_text(40, 2),
    "one two",
]


def similarity(left: str | None, right: str | None) -> float:
    x, y = (
        {key: 1 + math.log(n) for key, n in Counter(shingles(text)).items()}
        for text in (left, right)
    )
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in x.keys() & y.keys()
    )


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and similarity(texts[i], texts[j]) >= 0.8 - 1e-12
        ):
            canonical_id, merged_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                canonical_id if cluster_id == merged_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def test_probability_jaccard_matches_definition_and_respects_upper_bound():
    shingle_sets = weighted_shingles(pa.array(REPETITIVE_TEXTS), 5)
    for i, j in combinations(range(len(shingle_sets)), 2):
        exact = probability_jaccard(shingle_sets[i], shingle_sets[j])
        assert exact == pytest.approx(
            similarity(REPETITIVE_TEXTS[i], REPETITIVE_TEXTS[j])
        )
        overlaps = (
            shingle_sets[a][1][np.isin(shingle_sets[a][0], shingle_sets[b][0])].sum()
            for a, b in ((i, j), (j, i))
        )
        assert exact <= similarity_upper_bound(*overlaps) + 1e-12


def test_early_stopping_does_not_change_signatures():
    shingle_sets = weighted_shingles(pa.array(REPETITIVE_TEXTS), 5)
    num_slots = 16
    for text_index, signature in enumerate(compute_signatures(shingle_sets, num_slots)):
        hashes, weights = shingle_sets[text_index]
        interarrival_times, slots = draw_arrivals(
            hashes, np.arange(500)[:, None], num_slots
        )
        arrival_times = np.cumsum(interarrival_times, axis=0) / weights
        earliest = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
            for slot in range(num_slots)
        ]
        assert signature.tolist() == hashes[earliest].tolist()


def test_signature_collision_rate_matches_weighted_similarity():
    signatures = compute_signatures(
        weighted_shingles(pa.array(REPETITIVE_TEXTS), 5), 8192
    )
    for i, j in combinations(range(len(signatures)), 2):
        exact = similarity(REPETITIVE_TEXTS[i], REPETITIVE_TEXTS[j])
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.02)


@pytest.mark.parametrize(
    "block_bytes, broadcast_bytes", [(2**21, 2**24), (3000, 2**24), (3000, 0)]
)
def test_clusters_match_brute_force(spark, monkeypatch, block_bytes, broadcast_bytes):
    monkeypatch.setattr("acrewatt.operators.keyed.BROADCAST_BYTES", broadcast_bytes)
    base = generate_text(90, 10)
    template = generate_text(70, 11)
    edit_chain = [generate_text(80, 12)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], 1, step))
    words = generate_text(54, 13).split()
    distant_variants = [replace_words(base, 3, seed) for seed in range(100, 112)]
    texts = [
        *distant_variants,
        *(replace_words(base, seed % 3, seed) for seed in range(40)),
        *(f"{text} closing" for text in distant_variants),
        *(f"{template} {generate_text(25, seed)}" for seed in range(200, 215)),
        *(f"{template} {generate_text(15, seed)}" for seed in range(300, 310)),
        template,
        *edit_chain[::2],
        *edit_chain[1::2],
        base.upper().replace(" ", " \n"),
        *(" ".join(words[:count]) for count in (54, 44, 35)),
        *REPETITIVE_TEXTS,
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts), block_bytes=block_bytes
    )
    expected = brute_force_clusters(texts)
    assert {
        row["doc_id"]: row["class_id"] for row in collect_records(clusters_df)
    } == expected
    full_id = texts.index(" ".join(words))
    assert (
        expected[full_id] == expected[full_id + 1] != expected[full_id + 2]
    ), "exactly 0.8 is a link, 0.775 is none"


def test_edge_case_rows_get_expected_cluster_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (20, "twice"),
        (20, "twice"),
        (21, "version"),
        (21, "a"),
    ]
    actual = Counter(
        map(
            tuple,
            find_near_duplicate_clusters(table(spark, "documents", rows)).collect(),
        )
    )
    blank = [(0, 0), (1, 0), (2, 0)]
    short = [(3, 3), (4, 4), (5, 4), (21, 3), (21, 3)]
    assert actual == Counter(
        [
            *blank,
            *short,
            (6, 6),
            (7, 7),
            (8, 8),
            (9, 9),
            (None, None),
            (20, 20),
            (20, 20),
        ]
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(200, 1)
    rows = [
        (5, text),
        (2, replace_words(text, 1, 1)),
        (9, text),
        (9, text),
        (7, "b"),
        (7, "b"),
        (None, text),
        (8, None),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and conflicting_columns_are_intact(
        deduped := collect_records(deduped)
    )
    assert Counter(row["doc_id"] for row in deduped) == Counter([2, 7, 8, None])
