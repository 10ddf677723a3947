"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage
except the last preserves its input columns.
"""

import argparse
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.llm import mixing, queries
from acrewatt.llm.columns import unique_column_name
from acrewatt.llm.corpus import read_corpus
from acrewatt.llm.markov import fit_markov_models
from acrewatt.llm.near_duplicates import drop_near_duplicates
from acrewatt.llm.quality import drop_low_quality
from acrewatt.llm.secret_samples import bootstrap_samples
from acrewatt.llm.secret_scan import redact_secrets
from acrewatt.session import start_session
from acrewatt.sources import files
from acrewatt.sources.tables import store, table_path
from acrewatt.sources.workspace import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no text."""
    return drop_low_quality(docs, queries.train_quality_classifier(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    redacted_df = redact_secrets(docs, fit_markov_models(bootstrap_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to reduce the token share of dominant sources, languages and topics."""
    margins = [
        mixing.Margin(column)
        for column in ("source", "lang", mixing.lexical_topic(queries.NUM_TOPICS))
    ]
    rates_df = mixing.rake(docs, margins, mixing.word_count(), queries.MIXTURE_FRACTION)
    probability_col = unique_column_name(docs, "probability")
    return mixing.sample_mixture(docs, margins, rates_df, output=probability_col).drop(
        probability_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk with its token IDs."""
    return queries.build_packed_chunks(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written under `output` and read by the next stage.

    Rerunning with the same `output` resumes an interrupted run after its last completed stage.
    """
    folder = resolve_output_dir(spark, output, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    if output:
        _claim_output_dir(spark, output, sf_dir)
    resuming = bool(output)
    for name, stage in STAGES:
        completed_dir, next_attempt_dir = _resolve_stage_dirs(spark, folder, name)
        resuming = resuming and completed_dir is not None
        docs = (
            spark.read.parquet(completed_dir)
            if resuming
            else store(stage(spark, docs, sf_dir), next_attempt_dir)
        )
    return docs


def _claim_output_dir(spark: SparkSession, output: str, sf_dir: str) -> None:
    """Record the input files' fingerprint in `output`, raising if it already holds results for different inputs."""
    manifest_path = f"{output}/corpus.json"
    manifest = {
        "files": files.fingerprint(
            spark, [table_path(sf_dir, name) for name in ("documents", "labels")]
        )
    }
    if files.read_json_record(spark, manifest_path) not in (None, manifest):
        raise ValueError(
            f"{output} holds results for other documents or labels; choose a new folder."
        )
    files.write_json_record(spark, manifest_path, manifest)


def _resolve_stage_dirs(
    spark: SparkSession, folder: str, name: str
) -> tuple[str | None, str]:
    """Return the directories of a stage's latest attempt (None unless it completed) and of its next attempt.

    Existing attempts are never overwritten.
    """
    completed_dir = None
    for suffix in chain([""], (f"-{attempt}" for attempt in count(2))):
        path = f"{folder}/{name}{suffix}.parquet"
        if not files.exists(spark, path):
            return completed_dir, path
        completed_dir = path if files.exists(spark, f"{path}/_SUCCESS") else None


def main() -> None:
    """Run the pipeline from the command line and print document, sequence and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the results, or that of a stopped run",
    )
    args = parser.parse_args()
    chunks_df = run(start_session("corpus pipeline"), args.corpus, args.output)
    agg_exprs = (
        "count_if(start = 0) AS documents",
        "count_if(offset = 0) AS sequences",
        "sum(length) AS tokens",
    )
    chunks_df.selectExpr(*agg_exprs).show()


if __name__ == "__main__":
    main()
