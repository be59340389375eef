import os

import pytest

from earshot.session import build_session
from tests import warehouses

# Low thresholds let a few hundred rows exercise the code paths meant for billions: non-broadcast
# joins, hot key handling, segmented histories and multi-tile matrices.
TIGHT_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.earshot.rows_per_task": "60",
    "spark.earshot.segment_items": "12",
    "spark.earshot.paired_items": "4",
    "spark.earshot.cells_per_task": "2000",
    "spark.earshot.items_per_task": "25",
    "spark.earshot.scores_per_task": "600",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # Query planning and memory allocation dominate runtime on tiny tables; these settings reduce both.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.maxPlanStringLength": "1024",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for key, value in TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module", params=["spark", "tight_spark"])
def any_spark(request):
    """Return a Spark session, parametrized over the default limits and `TIGHT_LIMITS`."""
    return request.getfixturevalue(request.param)


def _get_warehouse_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_warehouse():
    return _get_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse():
    return _get_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory):
    return warehouses.write(
        warehouses.make_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory):
    return warehouses.write(
        {"dense_layers": warehouses.make_edge_case_tables()["dense_layers"]},
        tmp_path_factory.mktemp("empty"),
    )
