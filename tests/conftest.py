import os

import pytest

from folkscope.operators import friendships, skew
from folkscope.session import build_session
from folkscope.sources.output import Output
from folkscope.workspace import temporary_stages
from tests import odd_tables


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with temporary_stages(session):
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small tables by disabling broadcast joins and lowering hot-key thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 4)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 7)
    monkeypatch.setattr(skew, "ROWS_PER_GRID_SHARD", 3)
    monkeypatch.setattr(skew, "MAX_SHARDS", 16)
    monkeypatch.setattr(friendships, "AUDIENCES_PER_SHARD", 3)


@pytest.fixture
def eight_cores(spark, monkeypatch):
    """Pin ``defaultParallelism`` so that tests measuring work distribution behave the same on every machine."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def made_up_tables(session, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write_all(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "odd"])
def tables(request, configure):
    """Provide the sample tables, then synthetic edge-case tables with large-table settings and a non-UTC time zone."""
    if request.param == "sample":
        return request.getfixturevalue("small_tables")
    request.getfixturevalue("as_if_large")
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    return request.getfixturevalue("made_up_tables")
