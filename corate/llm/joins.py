"""A salted join for skewed corpora, where one host, header, passage or duplicate group accounts for many of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, so it can't split
a join of rows with their own group aggregate. This module hashes keys into a bounded number of buckets, counts the rows
per bucket in one scan, and salts the hot buckets. It builds and broadcasts no key list, and uses only built-in functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import get_shuffle_partitions
from corate.llm.frames import unique_column_name

# Salted keys are hash-partitioned, so several salts per task even out the imbalance from collisions.
SALTS_PER_TASK = 4
MAX_SALTS = 4096
# All keys in a hot bucket are replicated per salt, so the lookup side grows by at most about 1 / SLOTS_PER_SALT.
SLOTS_PER_SALT = 16


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` with a ``lookup`` table that has one row per join key.

    Rows with a hot key are salted by a hash of ``salt_columns``, so the salt is deterministic across task retries.
    ``df`` is scanned twice and should be cheap to recompute from a materialized table.
    """
    salt = unique_column_name(df, "salt")
    n_salts = _salt_counts(df, keys)
    salted = df.withColumn(salt, F.pmod(F.xxhash64(*salt_columns), n_salts))
    replicated = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, salt], how).drop(salt)


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression over ``keys`` that gives the number of salts each join key needs."""
    n_splits = min(SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    n_buckets = SLOTS_PER_SALT * n_splits
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_sizes.values()) / n_splits, 1)
    counts_csv = ",".join(
        str(math.ceil(bucket_sizes.get(i, 1) / rows_per_salt)) for i in range(n_buckets)
    )
    # A single string literal, constant-folded into an array, is far cheaper to plan than one literal per bucket.
    return F.get(F.split(F.lit(counts_csv), ",").cast("array<long>"), bucket)
