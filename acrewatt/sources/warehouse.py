"""Load tables into a SQL warehouse atomically over JDBC, so readers never see a mix of old and new rows."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.sources.tables import empty_dataframe
from acrewatt.sources.workspace import checkpoint_with_metrics

SETTING_PREFIX = "spark.acrewatt.warehouse."

# Spark opens one connection per partition; this limit avoids overloading the warehouse.
DEFAULT_CONNECTIONS = 16


class Warehouse:
    """A database client configured with Spark's JDBC options (`url`, `user`, `numPartitions` and so on)."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = {
            "numPartitions": str(DEFAULT_CONNECTIONS),
            "batchsize": "10000",
            **options,
        }

    @classmethod
    def for_session(cls, spark: SparkSession) -> Self:
        """Create a Warehouse from the session's `spark.acrewatt.warehouse.*` settings.

        If no URL is set, a local-mode session falls back to an in-memory Derby database for trial loads. The
        database opens no port, is not visible to other processes, and is discarded with the session.
        """
        settings = spark.conf.getAll
        options = {
            name.removeprefix(SETTING_PREFIX): settings[name]
            for name in settings
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise RuntimeError(
                    f"Set {SETTING_PREFIX}url to a JDBC URL that all executors can reach."
                )
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            options["url"] = "jdbc:derby:memory:acrewatt;create=true"
        return cls(spark, options)

    def replace_rows(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Overwrite `table` with `df`, creating it if needed, and return a DataFrame that reads it back.

        Executors load a staging table in parallel, then a single transaction replaces the target rows. A task
        retried after its insert committed stages duplicates, so each staged row carries a random token that
        is used to deduplicate on `key`, which must be a unique integer column.
        """
        df, metrics = checkpoint_with_metrics(df, low=F.min(key), high=F.max(key))
        staging_table = f"{table}_load_{uuid.uuid4().hex[:12]}"
        staging_df = df.selectExpr(
            "*", "xxhash64(reflect('java.util.UUID', 'randomUUID')) AS load_token"
        )
        for table_name, table_df in ((table, df), (staging_table, staging_df)):
            self._append(
                empty_dataframe(self.spark, table_df.schema.toNullable()), table_name
            )
        try:
            self._append(staging_df, staging_table)
            self._swap_in(staging_table, table, df.columns, key, metrics.rows)
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        partition_options = {
            "partitionColumn": key,
            "lowerBound": metrics.low or 0,
            "upperBound": metrics.high or 0,
        }
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, **partition_options, dbtable=table)
            .load()
        )

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    def _swap_in(
        self,
        staging_table: str,
        table: str,
        columns: list[str],
        key: str,
        expected_rows: int,
    ) -> None:
        quote = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier
        column_list = ", ".join(map(quote, columns))
        token_col = quote("load_token")
        with self._transaction() as statement:
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            count_result.next()
            insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            if count_result.getLong(1) > expected_rows:
                insert_sql += f" WHERE {token_col} IN (SELECT MIN({token_col}) FROM {staging_table} GROUP BY {quote(key)})"
            statement.executeUpdate(f"DELETE FROM {table}")
            statement.executeUpdate(insert_sql)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
