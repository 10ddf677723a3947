"""Synthetic training data for the secret scanner's Markov models, for use when no labelled data is available.

Negative samples are identifiers built from corpus words, so the corpus's languages are not classified as random.
Positive samples are hashes in the encodings used by keys and tokens. No real secrets are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.columns import array_literal, let

# Maximum number of documents to take words from, sampled by hash.
SAMPLE_DOCUMENTS = 2000
_SAMPLES_PER_DOCUMENT = 8
_BASELINE_SAMPLES = 4000

# Words that are common in source code, paths and URLs, which prose alone would not supply.
_CODE_WORDS = """
    abstract access account adapter add admin apache api app application array async attribute auth backup base
    binary block body buffer build builder button cache callback check class client column command commons
    component config connection container content context controller copyright count create customer data database
    debug default delete description dispatch document download element error event example exception execute
    export factory feature field file filter find font format function generic get graph group handler hash header
    helper html http identifier image implementation import index initialize input instance interface item java job
    json key layout length library license list listener load local log manager map max message method model module
    name network next node null number object option output package page parameter parser path payload policy
    position process product profile project property provider proxy public query queue read reference request
    resource response result return row schema script security select server service session set size source sql
    start status storage stream string style submit system table task template test text thread time type update
    url user util validate value version view widget window with worker write xml zone
""".split()


def bootstrap_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate class-balanced rows of `text` and `is_random`. An empty corpus still yields the baseline samples."""
    doc_hash = F.xxhash64("doc_id").alias("draw")
    max_hash = (
        docs.select(doc_hash)
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[A-Z]?[a-z]{3,}(?![^\s.,])"), 0)
    seeds = F.transform(
        F.sequence(F.lit(1), F.lit(_SAMPLES_PER_DOCUMENT)),
        lambda index: F.xxhash64(doc_hash, index),
    )
    code_words = array_literal(_CODE_WORDS, "array<string>")

    def make_sample_pair(seed: Column, doc_words: Column) -> Column:
        identifier = _random_identifier(seed, doc_words, code_words)
        return F.struct(
            identifier.alias("ordinary"), _random_string(seed).alias("random")
        )

    doc_pairs = let(
        words,
        lambda doc_words: F.transform(
            seeds, lambda seed: make_sample_pair(seed, doc_words)
        ),
    )
    corpus_pairs = docs.filter(doc_hash <= F.lit(max_hash)).select(F.inline(doc_pairs))
    baseline_pairs = docs.sparkSession.range(_BASELINE_SAMPLES).select(
        make_sample_pair(F.col("id"), code_words).alias("pair")
    )
    all_pairs = corpus_pairs.union(baseline_pairs.select("pair.*"))
    return all_pairs.selectExpr(
        "stack(2, ordinary, false, random, true) AS (text, is_random)"
    )


def _random_int(seed: Column, salt: Column | str, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, upper_bound), independent for each seed and salt."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")


def _random_choice(seed: Column, salt: str, *choices: Column) -> Column:
    return F.elt(_random_int(seed, salt, len(choices)) + 1, *choices)


def _random_identifier(seed: Column, doc_words: Column, code_words: Column) -> Column:
    """Join two to four parts in a common naming style. Each is a word or, occasionally, a number or filler."""

    def make_part(index: Column) -> Column:
        part_seed = F.xxhash64(seed, index)
        doc_word, code_word = (
            F.get(words, _random_int(part_seed, "word", F.size(words) + 1))
            for words in (doc_words, code_words)
        )
        digits = F.substring(
            F.xxhash64(part_seed).cast("string"),
            3,
            _random_int(part_seed, "digits", 10) + 1,
        )
        filler = F.repeat(
            _random_choice(part_seed, "filler", *map(F.lit, "-_+/xX0")), 8
        )
        bucket = _random_int(part_seed, "kind", 100)
        return F.coalesce(
            F.when(bucket < 48, doc_word),
            F.when(bucket < 88, code_word),
            F.when(bucket < 98, digits),
            filler,
        )

    def join_parts(parts: Column) -> Column:
        capitalised_parts = F.transform(parts, lambda word: F.initcap(word))
        separator = _random_choice(
            seed, "separator", *map(F.lit, ("", "", "_", "-", "/"))
        )
        plain, capitalised = (
            F.call_function("concat_ws", separator, words)
            for words in (parts, capitalised_parts)
        )
        return _random_choice(
            seed, "case", plain, plain, capitalised, capitalised, F.upper(plain)
        )

    return let(
        F.transform(F.sequence(F.lit(0), _random_int(seed, "parts", 3) + 1), make_part),
        join_parts,
    )


def _random_string(seed: Column) -> Column:
    """Generate 16 to 47 characters of hex, base64, or lowercase, uppercase or mixed-case alphanumerics."""
    digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        alphanumeric,
    ]
    encoded = _random_choice(
        seed, "encoding", *encodings, F.upper(alphanumeric), F.lower(alphanumeric)
    )
    return F.left(encoded, _random_int(seed, "length", 32) + 16)
