"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tests.awkward import write_edge_case_dataset
from tests.rows import write_dataset
from tests.session import create_local_session
from turnmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse [1]"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]
