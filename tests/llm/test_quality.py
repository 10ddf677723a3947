import numpy as np
import pyarrow as pa
import pytest

from acrewatt.llm.attention import TrainingConfig, train
from acrewatt.llm.corpus import read_corpus
from acrewatt.llm.passages import PASSAGE_BYTES, passage_features
from acrewatt.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    with_quality_scores,
)
from acrewatt.llm.queries import is_held_out, quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_are_intact,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, keyed, collect_records, sample_data_dir

SHORT_TRAINING = TrainingConfig(steps=150)


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic prose with one passage of uppercase words and exclamation marks in the middle."""
    return f"{generate_text(400, seed)} {generate_text(70, -seed).upper().replace(' ', '!! ')} {generate_text(400, seed + 1)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = rng.normal(size=(9, 5)), np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    network = train(*bags, labels, TrainingConfig(hidden=4, attention=3, steps=3))

    def compute_loss() -> float:
        probability = network.forward(*bags).probability
        return -np.mean(np.log(np.where(labels, probability, 1 - probability)))

    for name, gradient in network.gradients(*bags, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            ), name
            network.weights[name][index] -= 1e-7


def test_attention_learns_to_locate_corrupted_passage():
    texts = pa.array(
        [
            generate_text(870, seed) if seed % 2 else generate_corrupted_text(seed)
            for seed in range(1, 261)
        ]
    )
    labels = np.arange(1, 261) % 2
    model = QualityModel(train(*passage_features(texts[:200]), labels[:200]))
    for label, result in zip(
        labels[200:], model.of_texts(texts[200:]).to_pylist(), strict=True
    ):
        assert (result["score"] >= 0.7) == label
        assert (
            label
            or abs(np.argmax(result["attention"]) + 0.5 - len(result["attention"]) / 2)
            <= 1.5
        )


def test_passage_features_cover_full_text_and_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    features, passage_counts = passage_features(texts)
    assert passage_counts.tolist() == [
        -(-len(text.as_py().encode()) // PASSAGE_BYTES) for text in texts
    ]
    assert np.array_equal(
        features,
        np.vstack([passage_features(texts[i : i + 1])[0] for i in range(len(texts))]),
    )


def test_held_out_labels_are_predicted_without_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    labels_df = read_corpus(spark, data_dir, "labels")
    scores_df = quality_scores(spark, data_dir)
    held_out_rows = collect_records(
        scores_df.filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) >= 0.97
    )

    flipped_labels_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)


def test_edge_case_documents_and_labels_produce_valid_scores(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(100, seed) for seed in range(10))]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [*enumerate(texts), (None, "no id")])
    )
    valid_labels = [(8, 0), (9, 0), *((doc_id, 1) for doc_id in range(10, 20))]
    ignored_labels = [(0, 1), (3, 0), (3, 1), (4, None), (None, 0), (99, 0), (10, 1)]
    model = fit_quality_model(
        docs_df,
        table(spark, "labels", valid_labels + ignored_labels),
        training=TrainingConfig(steps=10),
    )
    baseline_model = fit_quality_model(
        docs_df.union(docs_df),
        table(spark, "labels", valid_labels),
        training=TrainingConfig(steps=10),
    )
    assert np.array_equal(
        model.network.weights["encoder"], baseline_model.network.weights["encoder"]
    )

    scored = keyed(with_quality_scores(docs_df, model), "doc_id")
    assert (
        scored[0]["score"] == scored[1]["score"] == 0
        and scored[4]["score"] == scored[5]["score"]
    )
    assert all(
        0 <= row["score"] <= 1 for row in scored.values()
    ) and conflicting_columns_are_intact(scored.values())
    accepted = keyed(drop_low_quality(docs_df, model), "doc_id")
    assert accepted and accepted.keys() == {
        doc_id for doc_id, row in scored.items() if row["score"] >= 0.7
    }


def test_training_sample_respects_document_and_passage_limits(spark, caplog):
    docs_df = documents(spark, ["x" * 2 * PASSAGE_BYTES] * 30)
    labels_df = table(spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(30)])
    with caplog.at_level("INFO", "acrewatt"):
        fit_quality_model(
            docs_df, labels_df, sample_documents=7, training=SHORT_TRAINING
        )
        fit_quality_model(
            docs_df, labels_df, sample_passages=9, training=SHORT_TRAINING
        )
    assert (
        "7 documents with 14 passages" in caplog.text
        and "4 documents with 8 passages" in caplog.text
    )


def test_without_labels_only_empty_texts_are_rejected(spark):
    docs_df = documents(spark, [None, "", "text"])
    assert keyed(
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, table(spark, "labels", []))
        ),
        "doc_id",
    ).keys() == {2}
