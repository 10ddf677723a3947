"""Checkpoint and scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from acrewatt.functions.text import quoted_name

_WORD_BYTES = 8
_checkpoint_dir_lock = threading.Lock()


class CheckpointMetrics(SimpleNamespace):
    """Metrics observed during a checkpoint: row count, estimated size in bytes, and any custom named metrics."""

    rows: int
    bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, ready for checkpoints.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="acrewatt-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, CheckpointMetrics]:
    """Checkpoint a DataFrame, observing its row count, estimated size and any extra `metrics` in the same pass."""
    fixed_bytes, variable_exprs = _estimate_bytes("", rows.schema)
    total_bytes = F.expr(
        f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *variable_exprs])}), 0)"
    )
    metrics = {"rows": F.count("*"), "bytes": total_bytes, **metrics}
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, CheckpointMetrics(**observation.get)


def _estimate_bytes(column: str, dtype: DataType) -> tuple[int, list[str]]:
    """Estimate a value's in-memory size as a fixed byte count and SQL expressions for its variable-length parts."""
    if isinstance(dtype, StructType):
        sizes = [
            _estimate_bytes(
                ".".join(filter(None, (column, quoted_name(field.name)))),
                field.dataType,
            )
            for field in dtype
        ]
        return _WORD_BYTES + sum(fixed_bytes for fixed_bytes, _ in sizes), [
            expr for _, exprs in sizes for expr in exprs
        ]
    if isinstance(dtype, ArrayType):
        fixed_bytes, exprs = _estimate_bytes("item", dtype.elementType)
        variable_exprs = (
            [f"aggregate({column}, 0L, (so_far, item) -> so_far + {' + '.join(exprs)})"]
            if exprs
            else []
        )
        return _WORD_BYTES, [
            f"coalesce({expr}, 0)"
            for expr in (f"{fixed_bytes}L * array_size({column})", *variable_exprs)
        ]
    return _WORD_BYTES, (
        [f"coalesce(octet_length({column}), 0)"]
        if isinstance(dtype, StringType | BinaryType)
        else []
    )
