"""Helpers for writing test tables and comparing results."""

import io
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
_LINES = {"line_no": pa.int64(), "line": pa.string()}
_MOVIE_RATINGS = {
    "user_id": pa.int64(),
    "item_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}
COLUMNS = {
    "song_ratings": {
        "user_id": pa.string(),
        "item_id": pa.string(),
        "rating": pa.float64(),
        "rated_at": _UTC_TIMESTAMP,
        "received_at": _UTC_TIMESTAMP,
    },
    "movie_ratings": _MOVIE_RATINGS,
    "personal_ratings": _MOVIE_RATINGS,
    "movies": {"item_id": pa.int64(), "title": pa.string()},
    "song_rating_lines": _LINES,
    "movie_rating_lines": _LINES,
    "personal_lines": _LINES,
    "movie_lines": _LINES,
}


class SimulatedInterruption(Exception):
    """Raised to simulate a job being killed mid-run."""


def number_lines(lines):
    return list(enumerate(lines, 1))


def write_tables(data_dir: Path, **tables) -> str:
    """Append the given row tuples to each named table in ``data_dir`` as one new Parquet file."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
        )
        pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each known table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in COLUMNS:
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, statement: str):
    """Run a SQL statement in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result.

    Row order is ignored and floats are compared to nine significant digits.
    """
    actual = df.toArrow()
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    order_by = ", ".join(f'"{name}"' for name in exact_columns + float_columns)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
        assert actual.column_names == expected.column_names
        actual, expected = (
            connection.from_arrow(table).order(order_by).to_arrow_table()
            for table in (actual, expected)
        )
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()))


def read_text_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a text output directory."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its file scans. The plan must have no shuffles or joins."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_write_bytes(spark, action) -> int:
    """Call ``action`` and return the number of shuffle bytes written while it ran. Requires a local session."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = bytes_counter.getCount()
    action()
    return bytes_counter.getCount() - bytes_before
