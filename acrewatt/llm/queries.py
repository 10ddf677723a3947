"""Queries that run each operator with its production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.llm import mixing, neighbours, quality, secret_scan, token_counts, warc
from acrewatt.llm.corpus import read_corpus
from acrewatt.llm.markov import fit_markov_models
from acrewatt.llm.near_duplicates import find_near_duplicate_clusters
from acrewatt.llm.packing import pack_documents
from acrewatt.llm.secret_samples import bootstrap_samples
from acrewatt.llm.sharding import assign_shards
from acrewatt.llm.vocabulary import resolve_tokenizer_path
from acrewatt.sources.workspace import resolve_output_dir

CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 24
NUM_TOPICS = 8

# Fraction of tokens sampled into the mixture. Downsampling leaves room to upweight small sources and languages.
MIXTURE_FRACTION = 0.6


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_classifier(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on `docs` using the labels in `data_dir`, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_corpus(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return their chunks, including the token `ids` and their `ids_crc32` checksum."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of its cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read_corpus(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label (1 for good) and `held_out` flag."""
    docs = read_corpus(spark, data_dir, "documents")
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    scored_docs = quality.with_quality_scores(
        docs, train_quality_classifier(docs, data_dir)
    )
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return the resulting page index."""
    archive_dir = resolve_output_dir(spark, output, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).drop(
        "file", "offset"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return build_packed_chunks(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), count=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and its `spans` as comma-separated `kind:start:end` values.

    `base_sha256` hashes only the spans from the fixed patterns, so it is stable across model changes.
    Each of those spans covers the full match, so an assignment runs from the name to the end of the value.
    """
    docs = read_corpus(spark, data_dir, "documents")
    scanned_docs = secret_scan.with_secret_spans(
        docs, fit_markov_models(bootstrap_samples(docs)), whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(parts, ",")

    *regex_kinds, model_kind = secret_scan.SECRET_KINDS
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(model_kind)).cast("bigint").alias(f"n_{model_kind}"),
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many code points fit."""
    docs = read_corpus(spark, data_dir, "documents")
    counts_df = token_counts.with_prefix_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    The sharding strategy (`law`) is always to balance by byte size. Adding a shard therefore moves
    every boundary, so there is no stable assignment to report and `grown_shard` is null.
    """
    docs = read_corpus(spark, data_dir, "documents")
    docs_with_checksum = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return assign_shards(docs_with_checksum, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics, and return them with their inclusion probability."""
    docs = read_corpus(spark, data_dir, "documents")
    annotated = docs.withColumns(
        {"topic": mixing.lexical_topic(NUM_TOPICS), "n_tokens": mixing.word_count()}
    )
    margins = [mixing.Margin(name) for name in ("source", "lang", "topic")]
    mixture = mixing.sample_mixture(
        annotated,
        margins,
        mixing.rake(annotated, margins, "n_tokens", MIXTURE_FRACTION),
    )
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )
