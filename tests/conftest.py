import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from panelcast.session import build_session
from tests import datasets

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=10,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# Tests run many query plans over few rows, so restrict the JIT to the fast C1 compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Helsinki",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.odd_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write input tables that are all empty except for ``model_trees``."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("empty"), model_trees=datasets.model_trees()
    )
