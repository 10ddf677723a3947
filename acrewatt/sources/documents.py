"""Read and write JSON and CSV exports for end users and web pages.

Executors serialize and write rows in parallel, one per line. For single-file output, the part files
are then concatenated byte for byte. Because each row stays on its own line, even a single large
JSON document can be read back in parallel.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.sources import files

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180: a header line, line breaks inside quotes, and quotes escaped by doubling.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    # The default is the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
}


def assert_finite(df: DataFrame) -> DataFrame:
    """Make double columns raise on NaN or Infinity, which are invalid in JSON and Spark would write as strings."""
    guard = "if(isnan({0}) OR abs({0}) = double('inf'), raise_error('{0} is not finite: ' || {0}), {0})"
    return df.withColumns(
        {
            name: F.expr(guard.format(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def to_json_line(value: Column) -> Column:
    """Serialize a struct to one JSON line, with explicit nulls and microsecond-precision UTC timestamps."""
    return F.to_json(value, JSON_OPTIONS)


def write_document(
    lines_df: DataFrame, path: str, header: str, separator: str, footer: str
) -> None:
    """Write a single-column DataFrame to one file: `header`, the rows in order joined by `separator`, and `footer`."""
    spark = lines_df.sparkSession
    with files.staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        lines_df.select(F.concat(F.lit(separator), lines_df[0])).write.text(
            f"{staging_dir}/parts", compression="none"
        )
        names = sorted(
            files.list_names(spark, f"{staging_dir}/parts"),
            key=lambda name: int(name.split("-")[1]),
        )
        parts = [f"{staging_dir}/parts/{name}" for name in names]
        files.concat_parts(
            spark,
            f"{staging_dir}/parts/whole",
            header,
            parts,
            footer,
            skip=len(separator.encode()),
        )
        files.move(spark, f"{staging_dir}/parts/whole", path)


def write_json_array(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a single JSON array of objects, preserving row order."""
    lines_df = assert_finite(df).select(to_json_line(F.struct("*")))
    write_document(lines_df, path, "[\n", ",", "]\n")


def write_json_lines(df: DataFrame, output_dir: str, replace: bool = False) -> None:
    """Write a DataFrame as JSON Lines. Fail if `output_dir` exists, unless `replace` is set."""
    writer = assert_finite(df).write.mode("overwrite" if replace else "errorifexists")
    writer.options(**JSON_OPTIONS).json(output_dir)


def read_json_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the records of a JSON array, feature collection or JSON Lines directory written by this module."""
    lines_df = spark.read.text(path).filter(
        "endswith(value, '}') AND NOT startswith(value, ']')"
    )
    parsed = F.from_json(
        F.expr("trim(LEADING ',' FROM value)"),
        schema,
        {**JSON_OPTIONS, "mode": "FAILFAST"},
    )
    return lines_df.select(F.inline(F.array(parsed)))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a single CSV file with a header, preserving row order. Strings are quoted and nulls are empty fields."""
    field_exprs = [
        (
            f"""'"' || replace({name}, '"', '""') || '"'"""
            if dtype == "string"
            else f"string({name})"
        )
        for name, dtype in df.dtypes
    ]
    lines_df = df.selectExpr(
        f"array_join(array({', '.join(field_exprs)}), ',', '') AS line"
    )
    write_document(lines_df, path, ",".join(df.columns) + "\n", "", "")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema, so only empty fields are null and a code such as `NA` stays a string."""
    return spark.read.options(**CSV_OPTIONS, mode="FAILFAST").schema(schema).csv(path)
