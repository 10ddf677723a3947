"""Tests that Python workers hold only a few megabytes of pixels at a time, regardless of partition size."""

import importlib
import tracemalloc

import pytest
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf
from acrewatt.sources.named_files import write_files

MB = 2**20


@pytest.fixture
def one_task(spark):
    """Return ids 0 to 5,999 in a single partition, with the Arrow batch size reset to Spark's default."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return spark.range(6000, numPartitions=1)


@pytest.fixture
def images(one_task):
    """Return 96 MB of synthetic pixels in a single partition, exceeding the default batch size."""
    return one_task.selectExpr("id", "binary(rpad(id, 16000, '.')) AS pixels")


@pytest.fixture
def peak_so_far():
    """Return a tracker to call with each id in order. The last call returns peak Python memory in bytes."""

    def track_peak_memory(row_id):
        if row_id == 0:
            # PyArrow imports pandas lazily. Import it before tracing so it does not inflate the peak.
            importlib.import_module("pandas")
            tracemalloc.start()
        if row_id < 5999:
            return None
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    return track_peak_memory


def test_image_udf_uses_bounded_memory(images, peak_so_far):
    peak_bytes = apply_image_udf(
        lambda row_id, _: peak_so_far(row_id), "bigint", "id", "pixels"
    )
    assert images.select(F.max(peak_bytes)).first()[0] < 16 * MB


def test_write_files_uses_bounded_memory(images, peak_so_far, tmp_path):
    def render(number, pixels):
        peak_bytes = peak_so_far(number)
        return {"peak": str(peak_bytes).encode()} if peak_bytes else {}

    write_files(images.toDF("number", "pixels"), str(tmp_path), render)
    assert int((tmp_path / "peak").read_text()) < 16 * MB
