import os
import tempfile

import pytest

from strata.session import local_session, work_root


@pytest.fixture(scope="session")
def spark():
    session = local_session("strata-tests", cores=4, shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark):
    """A fresh local folder for one test's files, under the session's work folder."""
    root = work_root(spark)
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=root)


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def rows(df, *cols):
    """Sorted tuples of a DataFrame's rows (NULLs sort first)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(x is not None, x) for x in t])
