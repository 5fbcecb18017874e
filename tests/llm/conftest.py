"""Fixture for the sample corpus directory."""

import os

import pytest


@pytest.fixture(scope="session")
def sample():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
