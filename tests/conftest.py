"""Shared fixtures for the Spark session and sample exports.

``TEST_DATA_DIR`` points to the directory containing the exports ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from caseloom.frames import local_frame
from caseloom.session import start_session
from tests.hostile import write_edge_case_copy


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC and with daylight saving to expose time zone dependencies.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def exports() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(exports) -> str:
    """Return the path to a 3,000-case export."""
    return str(exports / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(exports, tmp_path_factory) -> str:
    """Return the path to a 300-case export with extreme values, all-null columns and an empty table."""
    return write_edge_case_copy(exports / "sf0.001", tmp_path_factory.mktemp("hostile"))


@pytest.fixture(
    scope="session", params=os.environ.get("COMPARED_EXPORTS", "sf0.01").split(",")
)
def compared_dir(request, exports) -> str:
    """Return each export path for SQL comparisons. Set ``COMPARED_EXPORTS`` to use others, including ``hostile``."""
    return (
        request.getfixturevalue("hostile_dir")
        if request.param == "hostile"
        else str(exports / request.param)
    )
