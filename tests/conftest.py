import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from scoreline.session import local_session

    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder below the session's checkpoint folder, unique to the test."""
    from scoreline.session import fresh_folder

    return fresh_folder(spark, "test")
