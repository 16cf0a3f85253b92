import os
import shutil
import tempfile

import pytest

from rivulet.session import checkpoint_root, local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="rivulet-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
