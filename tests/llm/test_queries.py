"""End-to-end tests of the queries and pipeline on corpus directories. All documents and secrets are synthetic."""

import re

import duckdb
import pytest

import corpus_pipeline
from acrewatt import plain_sql
from acrewatt.llm import queries
from acrewatt.llm.corpus import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    conflicting_columns_are_intact,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    keyed,
    collect_records,
    sample_data_dir,
)

JVM_ONLY_QUERIES = [
    queries.secret_findings,
    queries.balanced_shards,
    queries.source_mixture,
]
PYTHON_UDF_QUERIES = [
    queries.near_duplicates,
    queries.quality_scores,
    queries.archived_pages,
    queries.packed_sequences,
    queries.nearest_embeddings,
    queries.token_budgets,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    results_df = query(spark, empty_corpus)
    assert query in PYTHON_UDF_QUERIES or not re.search(
        "Python|Pandas|Arrow", executed_plan(results_df)
    )
    assert not collect_records(results_df)


def test_archived_pages_match_reference_sql(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999]
    duplicates_df = table(
        spark,
        "pages",
        [(page_id or None, None, html) for page_id, html in enumerate(htmls * 3, -8)],
    )
    pages_df = read_corpus(spark, sample_data_dir("sf0.001"), "pages").union(
        duplicates_df
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        expected = conn.sql(plain_sql.load_statement("archived_pages")).to_arrow_table()
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).drop("url"), expected)


def test_pipeline_applies_every_stage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    docs_df, labels_df = read_corpus(spark, data_dir, "documents"), read_corpus(
        spark, data_dir, "labels"
    )
    good_doc = (
        docs_df.join(labels_df, "doc_id")
        .where("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
    )
    words = good_doc["text"].split()
    injected_docs = {
        5001: good_doc["text"],
        5002: replace_words(good_doc["text"], 2, seed=1),
        5003: "BUY!! NOW!! CHEAP!! " * 60,
        5004: " ".join(
            [*reversed(words), "password=hunter2hunter2", "zQ8vX2pL9wK4mT7yB1nR5c"]
        ),
        **dict(enumerate(EDGE_CASE_TEXTS, 6000)),
    }
    docs_df = with_conflicting_columns(
        docs_df.union(table(spark, "documents", injected_docs.items()))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / f"out/{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    accepted, deduped, redacted, mixed = (
        keyed(stage_df, "doc_id") for stage_df in stage_dfs
    )
    assert {5001, 5002, 5004} <= accepted.keys() and not {
        5003,
        6000,
        6001,
    } & accepted.keys()
    assert (
        good_doc["doc_id"] in deduped
        and not {5001, 5002} & deduped.keys()
        and len(deduped) > 0.8 * len(accepted)
    )
    assert redacted.keys() == deduped.keys() and redacted[5004]["text"].endswith(
        " password=[SECRET] [SECRET]"
    )
    assert redacted[5004]["n_chars"] == len(redacted[5004]["text"])
    assert 0.5 < len(mixed) / len(redacted) < 0.7 and conflicting_columns_are_intact(
        mixed.values()
    )
    assert {row["doc_id"] for row in collect_records(chunks_df)} == mixed.keys()


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = sample_data_dir("sf0.001")
    output_dir = str(tmp_path)
    executed_stages = []

    def patch_stages(**conditions: str) -> None:
        def make_stage(name: str):
            return lambda spark, docs_df, sf_dir: executed_stages.append(
                name
            ) or docs_df.where(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    patch_stages(
        even="doc_id % 2 = 0", long="boolean(raise_error('stopped'))", last="true"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    patch_stages(even="doc_id % 2 = 0", long="n_chars > 500", last="true")
    expected_df = read_corpus(spark, data_dir, "documents").where(
        "doc_id % 2 = 0 AND n_chars > 500"
    )
    for _ in range(2):
        assert_same_rows(corpus_pipeline.run(spark, data_dir, output_dir), expected_df)
    assert executed_stages == ["even", "long", "long", "last"]
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, sample_data_dir("sf0.01"), output_dir)
