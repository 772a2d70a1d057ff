"""Sample tables with enough labeled rows to test a classifier."""

import os

import pytest


@pytest.fixture(scope="session")
def largest_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
