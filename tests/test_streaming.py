"""Tests for streaming queries with incremental input and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from corate.plans import shared_sql as sql
from corate.streaming import ratings, ratings_sql
from corate.streaming.runner import STATE_DEFAULTS
from tests import awkward
from tests.support import assert_matches_sql, get_physical_plan, write_tables


def split_into_batches(rows, table_name):
    """Split rows into three batches. Movie training ratings all go first, as the first run fixes the predictor."""
    if table_name == "movie_ratings":
        held_out = [row for row in rows if row[3] is None or row[3] % 10 >= 6]
        training = [row for row in rows if row[3] is not None and row[3] % 10 < 6]
        return training + held_out[::3], held_out[1::3], held_out[2::3]
    return rows[::3], rows[1::3], rows[2::3]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "song_ratings.parquet").mkdir()
    assert ratings.stream_latest_ratings(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    data_dir = write_tables(tmp_path, song_ratings=awkward.song_ratings())
    latest_df = ratings.stream_latest_ratings(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(latest_df, ratings_sql.LATEST_RATINGS, data_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_ingests_lines_from_sample_tables(spark, small_dir):
    assert_matches_sql(
        ratings.stream_ingest_ratings(spark, small_dir),
        ratings_sql.SPLIT_RATING_LINES,
        small_dir,
    )


def test_ingests_lines_exactly_once_after_failed_run(spark, tmp_path):
    first_batch, second_batch, _ = split_into_batches(
        awkward.tables()["movie_rating_lines"], "movie_rating_lines"
    )
    data_dir = write_tables(tmp_path / "data", movie_rating_lines=first_batch)
    output_dir = f"{tmp_path}/out"
    ratings.stream_ingest_ratings(spark, data_dir, output_dir)

    source_dir = tmp_path / "data" / "movie_rating_lines.parquet"
    existing_files = set(source_dir.iterdir())
    write_tables(tmp_path / "data", movie_rating_lines=second_batch)
    (new_file,) = set(source_dir.iterdir()) - existing_files
    original_bytes = new_file.read_bytes()
    new_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        ratings.stream_ingest_ratings(spark, data_dir, output_dir)
    new_file.write_bytes(original_bytes)

    ingested_df = ratings.stream_ingest_ratings(spark, data_dir, output_dir)
    assert_matches_sql(ingested_df, ratings_sql.SPLIT_RATING_LINES, data_dir)
    assert "PartitionFilters: [isnotnull(split" in get_physical_plan(
        ingested_df.filter("split = 'test'")
    )
    malformed_sql = f"SELECT line_no FROM ({sql.parse_movie_ratings('movie_rating_lines')}) WHERE reason IS NOT NULL"
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/quarantine").select("line_no"),
        malformed_sql,
        data_dir,
    )
