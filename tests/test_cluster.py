from types import SimpleNamespace

import pytest

from corate.cluster import (
    run_concurrently,
    new_checkpoint_path,
    get_checkpoint_dir,
    estimate_num_tasks,
)


def test_checkpoint_paths_are_unique_and_under_configured_dir(spark):
    assert new_checkpoint_path(spark, "job").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
    assert new_checkpoint_path(spark, "job") != new_checkpoint_path(spark, "job")


def make_mock_cluster_session(settings):
    """Return a mock cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}/app"),
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    session, _ = make_mock_cluster_session({})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_checkpoint_dir_is_set_only_when_config_changes():
    session, checkpoint_dirs = make_mock_cluster_session({})
    for configured_dir in ("hdfs:///one", "hdfs:///one", "hdfs:///two"):
        session.conf["spark.checkpoint.dir"] = configured_dir
        get_checkpoint_dir(session)
    assert checkpoint_dirs == [None, "hdfs:///one/app", "hdfs:///two/app"]


def test_task_count_scales_with_row_count_within_bounds(spark):
    assert [
        estimate_num_tasks(spark, n_rows) for n_rows in (0, 40_000_000, 10**15)
    ] == [4, 100, 256]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
