import os
from contextlib import contextmanager

import pytest

from coppice.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def limits(spark):
    """Return a context manager that lowers size limits so that small inputs exercise the large-input code paths."""

    @contextmanager
    def override_limits(**settings):
        for name, value in settings.items():
            spark.conf.set(f"spark.coppice.{name}", str(value))
        try:
            yield
        finally:
            for name in settings:
                spark.conf.unset(f"spark.coppice.{name}")

    return override_limits
