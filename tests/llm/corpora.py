"""Small test corpora. All texts, addresses and secrets are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ing tion ble ly sh ou".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "two words",
    "two words",
    "Ünḯcödé İstanbul ΟΔΟΣ 😀 \x00   ﻿ 漢字",
    "we're <|endoftext|> they'll<|startoftext|>'ve  \n\n done ",
    "x" * 70_000,
    "long text, " * 120_000,
]

# Names that could collide with operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_value",
    "_found",
    "_range",
    "_rank",
    "_stays",
    "_assessment",
    "count",
    "quality",
    "a.b",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions.

    `schema` is a DDL string or a corpus table name. Missing trailing values are filled with nulls.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(SCHEMAS.get(schema, schema)))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def conflicting_columns_are_intact(rows: Iterable[dict]) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged in every row."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    """Return the word shingles of a text (naive reference implementation)."""
    words = (text or "").lower().split()
    return [
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    ]
