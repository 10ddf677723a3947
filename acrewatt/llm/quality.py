"""A document quality classifier with passage-level attention, trained on document-level labels."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.llm.attention import GatedAttention, TrainingConfig, train
from acrewatt.llm.batches import to_list_array, apply_sliced_udf
from acrewatt.llm.columns import unique_column_name
from acrewatt.llm.passages import NUM_FEATURES, PASSAGE_BYTES, passage_features
from acrewatt.operators.keyed import broadcast_if_small
from acrewatt.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Minimum score for a document to be accepted.
THRESHOLD = 0.7

# Size limits for the random training sample, which contains only whole labelled documents.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_PASSAGES = 40_000


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1 based only on their content. Null and empty texts score 0.

    A model fitted without any labelled text has no network and scores every non-empty text as 1.
    """

    network: GatedAttention | None

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with the text's `score` and per-passage `attention` weights that sum to 1."""
        return apply_sliced_udf(
            lambda: self.of_texts,
            "struct<score: double, attention: array<float>>",
            text,
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute scores and attention weights for a batch of texts."""
        features, counts = passage_features(texts)
        non_empty = counts > 0
        scores = non_empty.astype(float)
        attention = 1 / np.repeat(counts, counts)
        if self.network and non_empty.any():
            output = self.network.forward(features, counts[non_empty])
            # Floating-point error in matrix products varies by row, so round to make identical texts tie.
            scores[non_empty], attention = output.probability.round(9), output.attention
        columns = [
            pa.array(scores),
            to_list_array(attention.astype(np.float32), counts),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "attention"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality model from `labels`, which has a `doc_id` and a `quality` of 0 or 1.

    Null labels, labels without a matching non-empty document, and documents with conflicting labels are
    ignored. Duplicate rows count once. Sampling is hash-based, so it does not depend on row order or
    partitioning.
    """
    sample_df = _sample_labelled_documents(
        docs, labels, sample_documents, sample_passages
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        features, counts = passage_features(texts)
        return to_list_array(features, counts * NUM_FEATURES)

    train_data = sample_df.select(
        "draw",
        "quality",
        apply_sliced_udf(lambda: extract_features, "array<float>", "text").alias(
            "features"
        ),
    )
    train_data = train_data.toArrow().sort_by("draw")
    if not train_data.num_rows:
        log.warning(
            "No labelled text to learn quality from: every text that is not empty will be accepted."
        )
        return QualityModel(None)
    feature_lists = train_data["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    counts = feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    log.info(
        "Learning quality from %d documents with %d passages",
        len(counts),
        len(features),
    )
    return QualityModel(
        train(features, counts, train_data["quality"].to_numpy(), training)
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and per-passage `attention` columns without a shuffle."""
    temp_col = unique_column_name(docs, "assessment")
    scored_df = docs.withColumn(temp_col, model.assess())
    return scored_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("score", "attention")}
    ).drop(temp_col)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows whose text scores at least `threshold`."""
    return docs.filter(model.assess()["score"] >= threshold)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Sample the `text` and `quality` of labelled documents in hash (`draw`) order, within both size limits."""
    valid_labels_df = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    # Use a union and groupBy instead of a join so that hot keys are partially aggregated before the shuffle.
    combined_df = valid_labels_df.unionByName(
        docs.select("doc_id", F.lit(True).alias("exists")), allowMissingColumns=True
    )
    is_usable = F.expr("any(exists) AND min(quality) = max(quality) AS usable")
    labelled_df = (
        combined_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), is_usable)
        .filter("usable")
    )
    sampled_labels_df = broadcast_if_small(
        labelled_df.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )

    texts_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .filter("text <> ''")
    )
    texts_df = checkpoint(
        texts_df.select(
            F.xxhash64("doc_id", "text").alias("draw"), "quality", "text"
        ).distinct()
    )
    sizes_df = texts_df.select(
        "draw", F.ceil(F.octet_length("text") / PASSAGE_BYTES).alias("passages")
    )
    sizes_df = (
        sizes_df.filter(F.col("passages") <= max_passages)
        .orderBy("draw")
        .limit(max_documents)
    )
    within_limit_df = sizes_df.withColumn(
        "so_far", F.sum("passages").over(Window.orderBy("draw"))
    ).filter(f"so_far <= {max_passages}")
    return texts_df.filter(
        F.col("draw") <= F.lit(within_limit_df.agg(F.max("draw")).first()[0])
    )
