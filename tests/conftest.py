import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgerlens.operators import quantiles
from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        8, {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request):
    """Run a test twice: with the default size thresholds and with lowered ones."""
    if request.param != "small":
        request.getfixturevalue(request.param)
