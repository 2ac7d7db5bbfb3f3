"""Readers for the cleaned input tables and saved models that most jobs use."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.numbers import to_millionths
from corate.operators.ratings import (
    Holdout,
    filter_positive_ratings,
    filter_valid_ratings,
)
from corate.sources.files import InputError
from corate.sources.sinks import is_complete
from corate.sources.tables import read_table

# Default cutoffs for jobs that split their input into an initial load and an incremental update.
SONG_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)
MOVIE_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def song_ratings(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read song ratings with non-null IDs and a finite rating, keeping duplicates."""
    return filter_valid_ratings(
        read_table(spark, data_dir, "song_ratings"), *extra_cols
    )


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read movie ratings with non-null IDs and a finite rating, keeping duplicates."""
    return filter_valid_ratings(read_table(spark, data_dir, "movie_ratings"))


def personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positive ratings of the users requesting recommendations."""
    return filter_positive_ratings(read_table(spark, data_dir, "personal_ratings"))


def read_movie_holdout(
    spark: SparkSession, data_dir: str, with_personal: bool = False
) -> Holdout:
    """Read movie ratings split by timestamp, optionally adding personal ratings to the training set."""
    personal_ratings = (
        read_table(spark, data_dir, "personal_ratings") if with_personal else None
    )
    return Holdout.of(read_table(spark, data_dir, "movie_ratings"), personal_ratings)


def read_saved_neighbors(spark: SparkSession, model_dir: str, kind: str) -> DataFrame:
    """Read the output of ``user_neighbors`` or ``item_neighbors`` as ``id``, ``neighbor_id`` and ``weight``."""
    path = f"{model_dir}/{kind}_neighbors"
    if not is_complete(spark, path):
        raise InputError(f"{path} is missing or incomplete.")
    weight = to_millionths(F.col("sim")).cast("int").alias("weight")
    return spark.read.parquet(path).select(
        F.col(f"{kind}_id").alias("id"), "neighbor_id", weight
    )
