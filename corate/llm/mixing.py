"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.cluster import get_shuffle_partitions
from corate.llm.frames import unique_column_name, materialize, text_or_empty
from corate.operators.ranking import add_running_total
from corate.operators.skew import skew_join

# A document with more copies than this is dealt to several tasks before it is multiplied.
COPIES_PER_RUN = 100
# Counts further than this many deviations from the mean are less likely than a 53-bit draw can tell.
_POISSON_TAIL_STDDEVS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat and drop documents so that each ``source`` gets its target share of the characters, and shuffle them.

    ``weights`` are relative and apply among the sources present; a source that they don't name is left out. Without
    them a source weighs its size to the power 1 / ``temperature``. The result is ``epochs`` times as large as the
    input, in expectation. A null source is a source of its own, named None, and every text, also a null or empty
    one, counts one character more than it has.

    Each document occurs a Poisson-distributed number of times, drawn from the ``seed``, its ``doc_id`` and its
    ``text``, so reruns and repeated rows draw alike. Adds ``copy_no`` from 0 and ``shuffle_key``, by which the whole
    result is ordered.
    """
    tables = materialize(
        _build_poisson_cdfs(_compute_sampling_rates(docs, weights, temperature, epochs))
    )
    names = [
        unique_column_name(docs, name) for name in [*tables.columns, "draw", "count"]
    ]
    source, least, cumulative, draw, count = names
    drawn = docs.withColumns({source: _source_key(), draw: _sampling_hash(seed)})
    uniform = F.shiftrightunsigned(draw, 11) / 2.0**53
    n_copies = F.col(least) + F.size(
        F.filter(cumulative, lambda share: share <= uniform)
    )
    counted = skew_join(
        drawn, tables.toDF(source, least, cumulative), [source]
    ).withColumn(count, n_copies)

    runs = counted.withColumn("copy_no", F.lit(0).cast("long"))
    most = tables.agg(F.max(F.col("least") + F.size("cumulative"))).first()[0] or 0
    if most > COPIES_PER_RUN:
        later_starts = F.explode(
            F.sequence(F.lit(COPIES_PER_RUN), F.col(count) - 1, F.lit(COPIES_PER_RUN))
        )
        later = counted.filter(F.col(count) > COPIES_PER_RUN).withColumn(
            "copy_no", later_starts
        )
        runs = runs.union(
            later.repartition(
                get_shuffle_partitions(docs.sparkSession), draw, "copy_no"
            )
        )
    last = F.least(F.col("copy_no") + COPIES_PER_RUN, count) - 1
    copies = runs.withColumn(
        "copy_no", F.explode(F.when(F.col(count) > 0, F.sequence("copy_no", last)))
    )
    return (
        copies.withColumn("shuffle_key", F.xxhash64(draw, "copy_no"))
        .drop(*names)
        .orderBy("shuffle_key")
    )


def with_shuffle_key(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Rows that ``mix_sources`` made, and that have since lost its columns, with their ``shuffle_key`` again.

    Copies of a document are alike, so numbering them anew gives the same keys, whatever order the rows are in.
    """
    placed = mixed.select(
        F.struct("*"), _sampling_hash(seed), F.monotonically_increasing_id()
    ).toDF("row", "draw", "place")
    numbered = add_running_total(placed, ["draw"], ["place"])
    rekeyed = F.col("row").withField(
        "shuffle_key", F.xxhash64("draw", F.col("position") - 1)
    )
    return numbered.select(rekeyed.alias("row")).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty())


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Per ``source`` key that has any weight, the ``rate``: how often its documents must occur on average."""
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    sizes = docs.groupBy(_source_key().alias("source")).agg(
        F.sum(F.length(text_or_empty()) + 1).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        keys = F.array([_source_key(F.lit(name)) for name in weights]).cast(
            "array<string>"
        )
        weight = F.try_element_at(
            F.map_from_arrays(keys, F.lit([*map(float, weights.values())])), "source"
        )
    sources = materialize(sizes.withColumn("weight", weight.cast("double")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return sources.select(
        "source", (scale * F.col("weight") / F.col("size")).alias("rate")
    ).filter(F.col("rate") > 0)


def _source_key(source: Column | None = None) -> Column:
    """The source as a join key that is never null."""
    source = F.col("source") if source is None else source
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Per ``source`` the Poisson distribution function, ``cumulative``, from the count ``least`` on.

    Each probability follows from the one before, in logarithms, so high rates don't underflow.
    """
    reach = _POISSON_TAIL_STDDEVS * (F.sqrt("rate") + 1)
    counts = F.sequence(
        F.greatest(F.floor(F.col("rate") - reach), F.lit(0)),
        F.ceil(F.col("rate") + reach),
    )
    so_far = Window.partitionBy("source").orderBy("count")
    whole = Window.partitionBy("source")
    log_mass = F.sum(F.log(F.col("rate") / F.greatest("count", F.lit(1)))).over(so_far)
    masses = rates.withColumn("count", F.explode(counts)).withColumn(
        "mass", F.exp(log_mass)
    )
    shares = masses.withColumn(
        "share", F.sum("mass").over(so_far) / F.sum("mass").over(whole)
    )
    cumulative = F.sort_array(F.collect_list("share"))
    return shares.groupBy("source").agg(
        F.min("count").alias("least"), cumulative.alias("cumulative")
    )
