import os
from pathlib import Path

import pytest

import tripframe
from tests.support.odd_tables import make_edge_case_tables
from tests.support.rows import SCHEMAS, write_tables
from tests.support.settings import TIGHT_LIMITS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import the library and the test transports by name, so both must be on the path.
    repo_root = str(Path(tripframe.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = tripframe.build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            # A time zone with DST exposes wall-clock timestamps that are treated as instants.
            "spark.sql.session.timeZone": "Europe/London",
            # Fail on accidental cross joins, including in jobs that run inside an operator.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the sf0.01 sample tables and the edge-case tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("samples") / "sf0.01")


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so that small inputs exercise the hot-key and large-table code paths."""
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
