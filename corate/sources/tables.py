"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from corate.sources import files

LINE_SCHEMA = "line_no bigint, line string"
_MOVIE_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"

SCHEMAS = {
    "song_ratings": "user_id string, item_id string, rating double, rated_at timestamp, received_at timestamp",
    "movie_ratings": _MOVIE_RATING_SCHEMA,
    "personal_ratings": _MOVIE_RATING_SCHEMA,
    "movies": "item_id bigint, title string",
    "song_rating_lines": LINE_SCHEMA,
    "movie_rating_lines": LINE_SCHEMA,
    "personal_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
}

FILES_PER_BATCH_SETTING = "spark.corate.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of files per streaming micro-batch or per load from a folder."""
    return int(spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a file stream, oldest files first, with a limit on files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch(spark)
    )
    path = table_path(data_dir, name)
    if files.matches_files(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches the single file.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)
