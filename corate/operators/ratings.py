"""Cleaning, aggregating and splitting tables of ``user_id``, ``item_id`` and ``rating``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import checkpoint
from corate.functions.numbers import is_finite

PAIR_COLS = ["user_id", "item_id"]
RATING_COLS = [*PAIR_COLS, "rating"]
SPLITS = ("training", "validation", "test")


def filter_valid_ratings(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rows with non-null ids and a finite rating, selecting ``RATING_COLS`` and any ``extra_cols``."""
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return df.filter(has_ids & is_finite(F.col("rating"))).select(
        *RATING_COLS, *extra_cols
    )


def filter_positive_ratings(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid rows with a rating above 0."""
    return filter_valid_ratings(df, *extra_cols).filter(F.col("rating") > 0)


def filter_timestamped_ratings(df: DataFrame) -> DataFrame:
    """Return valid rows with a non-null ``ts``."""
    return filter_valid_ratings(df, "ts").filter(F.col("ts").isNotNull())


def distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct values of ``id_col``, checkpointed."""
    return checkpoint(df.select(id_col).distinct())


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their count ``n``. Do this first, as hash partitioning can't spread duplicates."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n"))


def aggregate_by_user_item(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user and item into a count ``n``, a sum ``total`` and a sum of ``squares``."""
    rating = F.col("rating")
    return ratings.groupBy(*PAIR_COLS).agg(
        F.count("*").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    )


def unpivot_by_kind(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each row into a user row and an item row, with ``kind``, ``id`` and ``other_id``."""
    kind_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("id"),
            F.col(other_id_col).alias("other_id"),
        )
        for kind, id_col, other_id_col in (
            ("user", "user_id", "item_id"),
            ("item", "item_id", "user_id"),
        )
    ]
    return df.select(F.inline(F.array(*kind_structs)), *extra_cols)


def group_sizes(ratings: DataFrame) -> DataFrame:
    """Count the ratings of every user and item in one pass. Returns ``kind``, ``id`` and ``size``."""
    return (
        unpivot_by_kind(ratings).groupBy("kind", "id").agg(F.count("*").alias("size"))
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item. A null ``rated_at`` is oldest; ties go to the higher rating."""
    latest = F.max(F.struct("rated_at", "rating")).alias("winner")
    return (
        ratings.groupBy(*PAIR_COLS)
        .agg(latest)
        .select(*PAIR_COLS, "winner.rating", "winner.rated_at")
    )


def assign_split(ts: Column) -> Column:
    """Assign a split by the timestamp's last digit: 0-5 training, 6-7 validation, 8-9 test.

    The digit is effectively random, but the assignment is deterministic across jobs and runs.
    """
    digit = F.pmod(ts, F.lit(10))
    return F.when(digit < 6, "training").when(digit < 8, "validation").otherwise("test")


@dataclass(frozen=True)
class Holdout:
    """Ratings labelled with their ``split`` and a ``personal`` flag."""

    rows: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, personal_ratings: DataFrame | None = None
    ) -> "Holdout":
        """Split ratings by ``ts``, keeping duplicates. Positive ``personal_ratings`` all go to training."""
        labelled = filter_timestamped_ratings(ratings).select(
            "*",
            assign_split(F.col("ts")).alias("split"),
            F.lit(False).alias("personal"),
        )
        if personal_ratings is not None:
            personal_training = filter_positive_ratings(personal_ratings).select(
                "*", F.lit("training").alias("split"), F.lit(True).alias("personal")
            )
            labelled = labelled.unionByName(personal_training, allowMissingColumns=True)
        return cls(labelled)

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits, with all columns."""
        return self.rows.filter(F.col("split").isin(*splits))

    @property
    def training(self) -> DataFrame:
        return self.part("training").select(*RATING_COLS)

    @property
    def validation(self) -> DataFrame:
        return self.part("validation").select(*RATING_COLS)

    @property
    def test(self) -> DataFrame:
        return self.part("test").select(*RATING_COLS)
