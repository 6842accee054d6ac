import os

import pytest

from cartograph.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="cartograph-llm-tests")


@pytest.fixture(scope="session")
def small(spark):
    """Folder of the smallest stored tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
