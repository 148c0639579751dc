import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import extracts
from tillhouse.session import build_session, using_settings
from tillhouse.storage import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # `stages_of` needs every stage of a job. By default Spark retains 1,000 and evicts skipped stages first.
            "spark.ui.retainedStages": "1000000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one whose offset and DST rules
            # differ from both UTC and the shop's time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small inputs stay spread across partitions like large ones."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stages_of(spark):
    """Return a function that runs a job with automatic broadcast joins disabled and returns its stage metrics."""
    spark_context = spark._jsc.sc()

    def collect_stage_metrics(job) -> list:
        start_stage_id = spark_context.dagScheduler().nextStageId()
        with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
        spark_context.listenerBus().waitUntilEmpty()
        end_stage_id = spark_context.dagScheduler().nextStageId()
        return [
            spark_context.statusStore().lastStageAttempt(stage)
            for stage in range(start_stage_id, end_stage_id)
        ]

    return collect_stage_metrics


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _extract_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return extracts.write(
        tmp_path_factory.mktemp("awkward"), extracts.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return extracts.write(tmp_path_factory.mktemp("empty"), {})


def _extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the extract {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
