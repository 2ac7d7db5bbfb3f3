import pytest
from pyspark.sql import functions as F

from corate.llm.joins import salted_join

N_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Build skewed input: a third of the join keys are 0, a few are null, and ``_salt`` collides with the salt column."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 5000
    )
    return spark.range(N_ROWS).select(
        "id", join_key.alias("key"), F.lit("mine").alias("_salt")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    salted_df = salted_join(rows, lookup_df, ["key"], ["id"], how)
    expected_df = rows.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert salted_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_join_to_aggregate_spreads_hot_key_across_partitions(rows, configure):
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = salted_join(
        rows, rows.groupBy("key").agg(F.min("id").alias("first")), ["key"], ["id"]
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < N_ROWS / 12


def test_handles_empty_input_on_either_side(rows):
    lookup_df = rows.select("key").distinct()
    assert salted_join(rows.limit(0), lookup_df, ["key"], ["id"]).isEmpty()
    assert (
        salted_join(rows, lookup_df.limit(0), ["key"], ["id"], "left").count() == N_ROWS
    )
