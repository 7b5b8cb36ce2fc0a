import os
import sys
import time

import pytest

# Collected timestamps are converted in the Python process's time zone; the
# tests compare them with UTC values.
os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from rivulet.session import build_session

    s = build_session("rivulet-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)
