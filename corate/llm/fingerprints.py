"""SimHash fingerprints of weighted terms, and the search for all near ones, in built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.frames import materialize, text_or_empty
from corate.llm.hamming import BITS, hamming_distance, build_table_masks
from corate.llm.joins import salted_join

# Weights saturate, so that neither frequent function words nor one huge token can outvote the rest of a text.
SATURATING_COUNT = 2
SATURATING_LENGTH = 12


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns in ``keep`` and the 64-bit ``fingerprint`` of each ``text``; all other columns are ignored.

    Terms are the lower-cased words between white space. A term weighs its count times its length, which stands in
    for rarity and keeps a fingerprint independent of the corpus. Each bit of a term's hash votes with that weight,
    up if set and down if not, and a fingerprint bit is set if its votes add up to more than 0. A tie, and so a null
    or blank text, gives 0. Rows that agree in ``keep``, nulls included, and in their text become one row.
    """
    keys = [f"kept_{number}" for number in range(len(keep))]
    texts = docs.select(
        *(F.col(name).alias(key) for name, key in zip(keep, keys)),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.sort_array(F.split(F.lower(text_or_empty()), r"\s+")).alias("words"),
    )
    # In the sorted words, an occurrence is beyond the saturating count if the word that far on is the same.
    later = F.slice("words", SATURATING_COUNT + 1, F.size("words"))
    terms = texts.select(
        *keys,
        "text_hash",
        F.inline_outer(F.arrays_zip("words", later)).alias("term", "later"),
    )
    voters = terms.filter(~F.col("term").eqNullSafe(F.col("later"))).withColumns(
        {
            "hash": F.xxhash64("term"),
            "weight": F.least(F.length("term"), F.lit(SATURATING_LENGTH)),
        }
    )

    in_favour = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(1) * F.col("weight"))
        for bit in range(BITS)
    ]
    tallies = voters.groupBy(*keys, "text_hash").agg(
        F.array(in_favour).alias("up"), F.sum("weight").alias("total")
    )
    bits = F.transform(
        "up",
        lambda up, bit: F.call_function(
            "shiftleft", (up > F.col("total") - up).cast("long"), bit
        ),
    )
    fingerprint = F.aggregate(
        bits, F.lit(0).cast("long"), lambda so_far, bit: so_far.bitwiseOR(bit)
    )
    return tallies.select(
        *(F.col(key).alias(name) for name, key in zip(keep, keys)),
        fingerprint.alias("fingerprint"),
    )


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, shard_size: int = 500
) -> DataFrame:
    """Each distinct ``fingerprint`` with lists, ``near``, of all others that differ in at most ``radius`` bits.

    A fingerprint has no row if it is null or has no neighbour, and may have several: each neighbour is in exactly
    one of its lists, and no list is longer than ``shard_size``. Copies are folded first, and the fingerprints under
    a crowded table key are split into shards that are probed separately.
    """
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    masks = build_table_masks(radius, distinct.count())
    own = F.col("fingerprint")
    prefixes = F.array([own.bitwiseAND(mask) for mask in masks])
    entries = distinct.select(
        "fingerprint", F.posexplode(prefixes).alias("table", "prefix")
    )

    sizes = entries.groupBy("table", "prefix").count().filter(F.col("count") > 1)
    n_shards = F.ceil(F.col("count") / shard_size)
    entries = materialize(
        salted_join(entries, sizes, ["table", "prefix"], ["fingerprint"])
    )
    shards = entries.groupBy(
        "table", "prefix", F.pmod(F.xxhash64(own), n_shards).alias("shard")
    ).agg(F.collect_list(own).alias("members"))
    probes = entries.withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))

    def is_found_here(other: Column) -> Column:
        meetings = [
            F.when(own.bitwiseXOR(other).bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        ]
        return (
            (hamming_distance(own, other) <= radius)
            & (own != other)
            & (F.coalesce(*meetings) == F.col("table"))
        )

    found = probes.join(shards, ["table", "prefix", "shard"])
    return found.select(
        "fingerprint", F.filter("members", is_found_here).alias("near")
    ).filter(F.size("near") > 0)
