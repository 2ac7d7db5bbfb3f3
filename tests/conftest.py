import os
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameReader

from corate.cluster import SHARD_ROWS_SETTING
from corate.session import get_local_session
from corate.sources import files
from tests import awkward
from tests.support import SimulatedInterruption, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose any dependence on the session time zone.
    session = get_local_session(
        cores=4,
        memory="6g",
        **{
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shard_rows(configure):
    """Reduce the shard size so small tables exercise the code paths for hot keys and large tables."""
    return lambda n_rows: configure(SHARD_ROWS_SETTING, n_rows)


@pytest.fixture
def opened(monkeypatch):
    """Return a list that records the input file paths of every ``DataFrameReader.parquet`` call."""
    paths, original_read = [], DataFrameReader.parquet

    def read_and_record_paths(*args):
        df = original_read(*args)
        paths.extend(Path(unquote(urlparse(url).path)) for url in df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_record_paths)
    return paths


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Raise ``SimulatedInterruption`` just before or just after the n-th subsequent store commit takes effect."""
    original_publish = files.publish_text

    def inject_failure(n, after=False):
        countdown = iter(range(n - 1, -1, -1))

        def publish_with_failure(*args):
            should_fail = next(countdown, None) == 0
            if after or not should_fail:
                original_publish(*args)
            if should_fail:
                raise SimulatedInterruption("stopped by the test")

        monkeypatch.setattr(files, "publish_text", publish_with_failure)

    return inject_failure
