import os
import time

import pytest

from sparkworks.session import build_session

# Python renders Spark timestamps in the process time zone; pin it to UTC so
# collected values compare equal to the UTC instants DuckDB returns.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", app_name="sparkworks-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_ROOT}/odd"
