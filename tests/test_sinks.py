"""Tests for table writes under object store rename semantics, where each file is copied and then deleted."""

import shutil
from itertools import count
from pathlib import Path

import pytest

from corate.sources import files
from corate.sources.sinks import is_complete, write_table
from tests.support import SimulatedInterruption, collect_sorted_rows


@pytest.fixture
def stop_at_step(monkeypatch):
    """Return a function that replaces renames with copy and delete steps and interrupts before step n (zero-based)."""

    def inject_failure(n):
        step_counter = count()

        def copy_and_delete(spark, staging_path, path):
            assert Path(staging_path).is_file() and not Path(path).exists()
            if next(step_counter) == n:
                raise SimulatedInterruption
            Path(path).parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(staging_path, path)
            if next(step_counter) == n:
                raise SimulatedInterruption
            Path(staging_path).unlink()

        monkeypatch.setattr(files, "publish", copy_and_delete)

    return inject_failure


def numbers(spark, start=0):
    """Return a DataFrame that writes two partitions of one file each when partitioned by `side`."""
    return spark.range(start, start + 4, numPartitions=1).selectExpr(
        "id", "id % 2 AS side"
    )


@pytest.mark.parametrize("step", range(10))
def test_write_can_be_retried_after_interruption_at_any_publish_step(
    spark, tmp_path, stop_at_step, step
):
    df, path = numbers(spark), f"{tmp_path}/out"
    stop_at_step(step)
    with pytest.raises(SimulatedInterruption):
        write_table(df, path, ["side"])
    if is_complete(spark, path) or (tmp_path / "out" / "_SUCCESS").exists():
        assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)

    write_table(df, path, ["side"])
    assert is_complete(spark, path) and collect_sorted_rows(
        spark.read.parquet(path)
    ) == collect_sorted_rows(df)


def test_conflicting_write_completes_interrupted_publish_and_is_rejected(
    spark, tmp_path, stop_at_step
):
    stop_at_step(4)
    with pytest.raises(SimulatedInterruption):
        write_table(numbers(spark), f"{tmp_path}/out", ["side"])
    with pytest.raises(FileExistsError):
        write_table(numbers(spark, start=10), f"{tmp_path}/out", ["side"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(numbers(spark))


def test_successful_write_removes_staging_directory(spark, tmp_path):
    assert (
        write_table(spark.range(200, numPartitions=100), f"{tmp_path}/out/").count()
        == 200
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
