import os

import pytest

from tallyfold.session import build_session
from tests.made_up_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # With blocks this small, TCP would add delayed-ACK latency to every task.
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Directory of synthetic tables with nulls, duplicates and edge-case strings."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def small_folder():
    """Dataset directory with about 400 training rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    """Dataset directory with about 4,000 training rows in 13 classes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(
    scope="session", params=["odd", pytest.param("medium", marks=pytest.mark.slow)]
)
def folder(request):
    """Each dataset directory that the queries are tested against."""
    return request.getfixturevalue(f"{request.param}_folder")
