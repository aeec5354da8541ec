import os

import pytest

from carefabric.session import build_session, checkpoint_root
from tests.built_tables import build_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="carefabric-tests", local_memory="6g")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def table_folders(root):
    """The smallest scale and, when present, the copy with nulls and repeated keys."""
    folders = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.fixture(scope="session")
def tables(spark):
    return build_tables(spark)
