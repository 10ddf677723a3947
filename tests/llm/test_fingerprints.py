import numpy as np
import pytest

from acrewatt.llm.fingerprints import Fingerprinter, with_fingerprints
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
from tests.support import keyed


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits):
    """Short texts leave most bins empty, which exercises densification."""
    cases = [
        (length, num_edits)
        for length in (9, 20, 600)
        for num_edits in (1, length // 9, length // 30)
    ] * 40
    pairs = [
        (
            generate_text(length, seed),
            replace_words(generate_text(length, seed), n, seed),
        )
        for seed, (length, n) in enumerate(cases)
    ]
    shingle_sets = [
        (set(shingles(left)), set(shingles(right))) for left, right in pairs
    ]
    rows = [
        (*pair, len(x & y) / len(x | y))
        for pair, (x, y) in zip(pairs, shingle_sets, strict=True)
    ]
    fingerprinter = Fingerprinter(bits=bits)
    fingerprints_df = table(
        spark, "a string, b string, exact double", rows
    ).withColumns({name: fingerprinter.fingerprint(name) for name in "ab"})
    estimates, exact = np.array(
        fingerprints_df.select(fingerprinter.likeness("a", "b"), "exact").collect()
    ).T
    assert estimates.min() >= 0 and (estimates[exact == 1] == 1).all()
    assert abs(np.mean(estimates - exact)) < 0.012
    assert np.std(estimates - exact) < (0.06 if bits == 1 else 0.035)


def test_edge_case_fingerprints_match_only_for_same_normalized_words(spark):
    rows_by_id = keyed(
        with_fingerprints(
            with_conflicting_columns(
                documents(spark, [*EDGE_CASE_TEXTS, "TWO\nwords "])
            )
        ),
        "doc_id",
    )
    fingerprints = [
        rows_by_id[doc_id]["fingerprint"] for doc_id in range(len(rows_by_id))
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        4,
    ]
    assert {len(value) for value in fingerprints} == {
        256
    } and conflicting_columns_are_intact(rows_by_id.values())


def test_similarity_is_low_for_distinct_single_shingles_and_null_for_null_input(spark):
    fingerprinter = Fingerprinter()
    pairs_df = table(
        spark, "a string, b string", [(f"first {n}", f"second {n}") for n in range(200)]
    )
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    assert (
        max(
            row[0]
            for row in fingerprints_df.select(
                fingerprinter.likeness("a", "b")
            ).collect()
        )
        < 0.1
    )
    assert (
        fingerprints_df.selectExpr("a", "string(NULL) AS b")
        .select(fingerprinter.likeness("a", "b"))
        .first()[0]
        is None
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert not keyed(with_fingerprints(documents(spark, [])), "doc_id")


def test_rejects_layout_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=1)
