"""Fixture for the classifier evaluation corpus."""

import os

import pytest


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
