import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillhouse import session


def _mock_cluster_session(settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    spark = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.scratch_folder(spark, "step").startswith("hdfs:///shared/step-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(_mock_cluster_session({}))


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    completed = []

    def run_slow_job() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, [lambda: 1 / 0, run_slow_job])
    assert completed == ["slow"]


def test_overlapping_contexts_restore_setting_after_last_exit(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    first, second = (
        session.using_settings(spark, {conf_key: "true"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_intermediate_tables_keep_only_latest_and_clean_up_on_exit(spark):
    with session.IntermediateTables(spark) as intermediates:
        table = intermediates.write(spark.range(1))
        for _ in range(2):
            table = intermediates.advance(table, table.union(table))
        root = Path(urlparse(table.inputFiles()[0]).path).parents[1]
        assert (table.count(), len(list(root.iterdir()))) == (4, 1)
    assert not root.exists() and root.parent.exists()
