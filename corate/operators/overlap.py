"""All-pairs similarity search over full sparse vectors, with no sampling cap.

A self-join on feature is quadratic in the frequency of the most common feature. Prefix filtering
(Bayardo, Ma and Srikant, WWW 2007) avoids that without false negatives. Each unit vector's features are sorted
from rare to common, and the ``reach`` column holds the L2 norm of the suffix starting at each feature. Two
suffixes contribute at most the product of their norms to the cosine. Candidate pairs are only generated
while that product is large, which excludes common features unless they dominate both vectors.
Two 64-bit signatures per vector prune most false positives, and the remaining candidates are verified exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import checkpoint, get_shard_rows, get_shuffle_partitions
from corate.operators.ranking import add_running_total
from corate.operators.skew import KeyLoad, skew_join

# Prefixes extend this far below the threshold, so a true match has at least this much prefix similarity.
_MIN_PREFIX_SIMILARITY = 0.05
_FLOAT_TOLERANCE = 1e-9
_SIGNATURE_HASHES = {"bits": F.hash, "other_bits": F.xxhash64}


def cosine_pairs(
    entries: DataFrame, threshold: float, min_squared_norm: float = 0.0
) -> DataFrame:
    """Return all pairs of vectors with a cosine similarity of at least ``threshold``.

    ``entries`` has one positive ``value`` per ``id`` and ``feature``. Vectors whose squared L2 norm is
    below ``min_squared_norm`` are excluded. Returns ``id_a``, a larger ``id_b``, their squared norms
    ``energy_a`` and ``energy_b``, ``sim`` and the number of shared features ``n_common``.
    """
    if not _MIN_PREFIX_SIMILARITY < threshold <= 1:
        raise ValueError(
            f"threshold must be above {_MIN_PREFIX_SIMILARITY} and at most 1."
        )
    threshold -= _FLOAT_TOLERANCE
    vectors = _normalize_vectors(checkpoint(entries), min_squared_norm)
    return _compute_exact_cosines(
        _generate_candidate_pairs(vectors, threshold), vectors
    ).filter(F.col("sim") >= threshold)


def jaccard_pairs(sets: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` features and a Jaccard index of at least ``threshold``.

    ``sets`` has ``id`` and ``feature``. A Jaccard index of J implies a cosine of at least 2J / (1 + J).
    """
    entries = sets.distinct().withColumn("value", F.lit(1.0))
    pairs = cosine_pairs(entries, 2 * threshold / (1 + threshold), min_size)
    jaccard = F.col("n_common") / (
        F.col("energy_a") + F.col("energy_b") - F.col("n_common")
    )
    return pairs.select("id_a", "id_b", "n_common", jaccard.alias("jaccard")).filter(
        F.col("jaccard") >= threshold
    )


def _normalize_vectors(entries: DataFrame, min_squared_norm: float) -> DataFrame:
    frequencies = checkpoint(
        entries.groupBy("feature").agg(F.count("*").alias("frequency"))
    )
    value = F.col("value")
    squared_norm = F.col("group_total")
    frequency_order = [F.desc("frequency"), "feature"]
    running_totals = add_running_total(
        checkpoint(skew_join(entries, frequencies, ["feature"])),
        ["id"],
        frequency_order,
        value * value,
    )
    return checkpoint(
        running_totals.filter(
            (squared_norm > 0) & (squared_norm >= min_squared_norm)
        ).select(
            "id",
            "feature",
            (value / F.sqrt(squared_norm)).alias("value"),
            F.sqrt(F.col("position") / squared_norm).alias("reach"),
            squared_norm.alias("energy"),
        )
    )


def _build_prefix_index(vectors: DataFrame, min_suffix_norm: float) -> DataFrame:
    """Return the prefix entries, each with its vector's ``size``, min and max values, and bit signatures."""

    def build_signature(name: str) -> Column:
        bit_index = F.pmod(_SIGNATURE_HASHES[name]("feature"), F.lit(64)).cast("int")
        return F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        ).alias(name)

    agg_exprs = (
        F.count("*").alias("size"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )
    vector_stats = checkpoint(
        vectors.groupBy("id").agg(*agg_exprs, *map(build_signature, _SIGNATURE_HASHES))
    )
    return checkpoint(
        skew_join(
            vectors.filter(F.col("reach") >= min_suffix_norm), vector_stats, ["id"]
        )
    )


def _min_missing_features(side: str, other_side: str) -> Column:
    """Return a lower bound on the features absent from the other vector. Each missing signature bit implies one."""
    missing_bits = (
        F.col(f"{name}_{side}").bitwiseAND(F.bitwise_not(f"{name}_{other_side}"))
        for name in _SIGNATURE_HASHES
    )
    return F.greatest(*map(F.bit_count, missing_bits))


def _max_shared_squared_norm(side: str, other_side: str) -> Column:
    """Return an upper bound on a vector's squared norm over shared features, given that the current one is shared."""
    value, min_value, max_value = (
        F.col(f"{name}_{side}") for name in ("value", "smallest", "largest")
    )
    n_missing = _min_missing_features(side, other_side)
    max_shared = F.least(
        F.col(f"size_{side}") - n_missing,
        F.col(f"size_{other_side}") - _min_missing_features(other_side, side),
    )
    return F.least(
        1 - n_missing * min_value * min_value,
        value * value + (max_shared - 1) * max_value * max_value,
    )


def _generate_candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with enough prefix similarity. The self-join on a hot feature is split into square blocks."""
    spark = vectors.sparkSession
    min_suffix_norm = threshold - _MIN_PREFIX_SIMILARITY
    prefixes = _build_prefix_index(vectors, min_suffix_norm)
    load = KeyLoad.measure(
        prefixes, ["feature"], limit=math.isqrt(get_shard_rows(spark))
    )

    def build_join_side(suffix: str, salt_col: str, other_salt_col: str) -> DataFrame:
        renamed = prefixes.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in prefixes.drop("feature").columns}
        )
        return load.replicate(load.scatter(renamed, salt_col), other_salt_col)

    left = build_join_side("a", "_row", "_column")
    right = build_join_side("b", "_column", "_row")
    join_keys = [name for name in left.columns if name in right.columns]
    return (
        left.repartition(get_shuffle_partitions(spark), *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter(
            (F.col("id_a") < F.col("id_b"))
            & (F.col("reach_a") * F.col("reach_b") >= min_suffix_norm)
        )
        .filter(
            _max_shared_squared_norm("a", "b") * _max_shared_squared_norm("b", "a")
            >= threshold**2
        )
        .groupBy("id_a", "id_b", "energy_a", "energy_b")
        .agg(F.sum(F.col("value_a") * F.col("value_b")).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_PREFIX_SIMILARITY)
        .drop("evidence")
    )


def _compute_exact_cosines(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute exact cosines by looking up the features of each pair's smaller-norm vector in the other vector."""
    a_is_shorter = F.col("energy_a") <= F.col("energy_b")
    oriented_pairs = candidates.withColumns(
        {
            "id": F.when(a_is_shorter, F.col("id_a")).otherwise(F.col("id_b")),
            "longer_id": F.when(a_is_shorter, F.col("id_b")).otherwise(F.col("id_a")),
        }
    )
    values = vectors.select("id", "feature", "value")
    probe_features = KeyLoad.measure(values, ["id"]).join(
        values, checkpoint(oriented_pairs)
    )
    shared_features = skew_join(
        probe_features,
        values.toDF("longer_id", "feature", "longer_value"),
        ["longer_id", "feature"],
    )
    sim = F.least(F.sum(F.col("value") * F.col("longer_value")), F.lit(1.0))
    return shared_features.groupBy(*candidates.columns).agg(
        sim.alias("sim"), F.count("*").alias("n_common")
    )
