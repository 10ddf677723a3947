from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acrewatt.llm.mixing import Margin, lexical_topic, rake, sample_mixture, word_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_are_intact,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import keyed, collect_records

CELL_SCHEMA = "source string, lang string, topic int, tokens bigint"


def expected_tokens(rates_df, margin_index: int) -> dict:
    totals = Counter()
    for row in collect_records(rates_df):
        assert 0 < row["probability"] <= 1
        totals[row["cell"][margin_index]] += row["tokens"] * row["probability"]
    return dict(totals)


@pytest.mark.parametrize("cells_per_task", [1000, 0])
def test_sampling_rates_match_reference_raking(spark, cells_per_task):
    tokens = np.random.default_rng(0).integers(500, 1500, size=(3, 2, 2))
    target_shares = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.5, 0.5]),
        tokens.sum(axis=(0, 1)) / tokens.sum(),
    ]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 50:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.25
            * tokens.sum()
            * target_shares[axis].reshape(marginals.shape)
            / marginals
        )

    docs = table(
        spark,
        CELL_SCHEMA,
        [
            (str(s), str(l), t, int(tokens[s, l, t]))
            for s, l, t in np.ndindex(tokens.shape)
        ],
    )
    margins = [
        Margin("source", {"0": 5, "1": 3, "2": 2}),
        Margin("lang", exponent=0),
        Margin("topic", exponent=1),
    ]
    rates = collect_records(
        rake(
            docs, margins, "tokens", 0.25, tolerance=1e-3, cells_per_task=cells_per_task
        )
    )
    assert len(rates) == tokens.size
    for row in rates:
        assert row["probability"] == pytest.approx(
            (fitted / tokens)[*map(int, row["cell"])], rel=1e-3
        )


def test_rare_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    sizes = {"large": 6000, "medium": 3900, None: 100, "unlisted": 5000}
    docs = table(
        spark,
        CELL_SCHEMA,
        [
            (name, lang, 0, size // 2)
            for name, size in sizes.items()
            for lang in ("en", "fr")
        ],
    )
    margins = [
        Margin("source", {"large": 1, "medium": 1, None: 1, "absent": 1}),
        Margin("lang", {"en": 3, "fr": 2}),
    ]
    rates_df = rake(docs, margins, "tokens", 0.4)
    assert expected_tokens(rates_df, 0) == pytest.approx(
        {"large": 1950, "medium": 1950, None: 100}, rel=1e-3
    )
    assert expected_tokens(rates_df, 1) == pytest.approx(
        {"en": 2400, "fr": 1600}, rel=1e-3
    )


def test_infeasible_margins_are_logged(spark, caplog):
    docs = table(spark, CELL_SCHEMA, [("a", "en", 0, 1000), ("b", "fr", 0, 1000)])
    rake(
        docs,
        [Margin("source", {"a": 3, "b": 1}), Margin("lang", exponent=0)],
        "tokens",
        0.3,
        most_sweeps=4,
    )
    assert "could not all be met" in caplog.text


def test_sample_matches_target_margins_regardless_of_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 11) AS text",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "if(id % 7 < 5, 'en', 'de') AS lang",
    )
    margins = [Margin("source", exponent=0), Margin("lang", exponent=0)]
    rates_df = rake(docs, margins, word_count(), 0.4)
    sample_df = sample_mixture(docs, margins, rates_df).withColumn(
        "tokens", word_count()
    )
    for column, num_levels in (("source", 5), ("lang", 2)):
        totals = [
            total for _, total in sample_df.groupBy(column).sum("tokens").collect()
        ]
        assert totals == pytest.approx(
            [0.4 * 360_000 / num_levels] * num_levels, rel=0.04
        )
    id_sum = F.sum("doc_id")
    assert (
        sample_mixture(docs.repartition(5), margins, rates_df).select(id_sum).first()
        == sample_df.select(id_sum).first()
    )
    assert (
        sample_mixture(docs, margins, rates_df, seed=1).select(id_sum).first()
        != sample_df.select(id_sum).first()
    )


def test_full_sample_preserves_all_edge_case_rows(spark):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "a")]
    docs = with_conflicting_columns(table(spark, "documents", input_rows))
    margins = [Margin("source"), Margin("lang")]
    rows = collect_records(
        sample_mixture(docs, margins, rake(docs, margins, word_count(), 1))
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        input_rows
    ) and conflicting_columns_are_intact(rows)


def test_lexical_topic_depends_only_on_long_words(spark):
    texts = [
        None,
        "only short words",
        "a telescope for astronomy",
        "astronomy needs a telescope",
    ]
    actual = keyed(
        documents(spark, texts).select("doc_id", lexical_topic(1000).alias("topic")),
        "doc_id",
    )
    assert (
        actual[0]["topic"] is actual[1]["topic"] is None
        and actual[2]["topic"] == actual[3]["topic"] is not None
    )
