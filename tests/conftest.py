import pytest

from acrewatt.session import start_session
from tests import odd_rows
from tests.builders import write_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session with a large UTC offset to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "acrewatt-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Provide a data directory containing only the handwritten edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.build_tables())


@pytest.fixture(scope="session")
def mixed_data(tmp_path_factory):
    """Provide a data directory containing the smallest sample dataset plus the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        on_top_of=sample_data_dir("sf0.001"),
        **odd_rows.build_tables()
    )
