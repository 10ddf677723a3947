"""Parquet tables in a corpus directory.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
- `labels`: `quality` labels (0 or 1) for a subset of documents, keyed by `doc_id`.
- `pages`: crawled pages with `page_id`, `url` and `html`.
- `embeddings`: `vec_id` and `embedding`.
"""

from pyspark.sql import DataFrame, SparkSession

from acrewatt.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))
