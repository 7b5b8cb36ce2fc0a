import pytest


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from rivulet.session import build_session

    return build_session("corpus-tests", master="local[4]", shuffle_partitions=4,
                         extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
