"""Finding and removing benchmark text in training documents, with built-in functions only.

The hashes of the benchmark's word n-grams are broadcast as a set. Every window of every document is hashed and looked
up where the document lies, so only the few that hit are ever written or shuffled. Those are verified against the
n-grams' words, which rules out collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.frames import Keyed, materialize, text_or_empty
from corate.llm.terms import SEPARATORS, extract_terms
from corate.operators.skew import skew_join

# An entry of the broadcast set is two longs.
MAX_SET_ENTRIES = 2_000_000


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_set_entries: int = MAX_SET_ENTRIES,
) -> DataFrame:
    """Cut from each document the words that lie in an occurrence of an n-gram of the ``benchmark``.

    An n-gram is ``window`` consecutive terms of an item's ``text``, or all of them if there are fewer. Null and
    wordless texts, on either side, match nothing. Adds the columns

    - ``n_words`` and ``n_hit``, the words that an occurrence covers;
    - ``hit_spans``, the maximal runs of those as ``start`` and ``stop`` word positions from 0;
    - ``item_ids``, the distinct ids of the items that occur, in order; an item with a null id hits but isn't listed;
    - ``kept_text``, the text as written, without the hit words and the separators that follow them.

    ``max_set_entries`` bounds the broadcast, not the benchmark. Beyond it hashes share entries, so more windows are
    verified, by a shuffle if need be, and the result is the same.
    """
    keyed = Keyed.of(docs)
    found = keyed.attach(_find_contamination(keyed, benchmark, window, max_set_entries))
    kept = F.when(F.col("n_hit") == 0, text_or_empty()).otherwise(
        _remove_spans(text_or_empty(), F.col("hit_spans"))
    )
    return found.withColumn("kept_text", kept)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.0,
    max_set_entries: int = MAX_SET_ENTRIES,
) -> DataFrame:
    """The documents, unchanged, of whose words ``remove_benchmark_spans`` would cut at most ``max_hit_share``."""
    keyed = Keyed.of(docs)
    findings = _find_contamination(keyed, benchmark, window, max_set_entries)
    return keyed.without(
        findings.filter(F.col("n_hit") > max_hit_share * F.col("n_words"))
    )


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each ``item_id`` with its distinct ``ngram`` values, their ``length`` in words and their ``hash``."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    items = _with_words(benchmark.select("item_id", "text")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    windows = items.select(
        "*", length.alias("length"), _explode_window_starts(F.size("words") - length)
    )
    return windows.select(
        "item_id",
        _window_ngram().alias("ngram"),
        "length",
        _window_hash(window).alias("hash"),
    ).distinct()


def build_hash_bitset(ngrams: DataFrame, n_entries: int) -> DataFrame:
    """The set of hashes in at most ``n_entries`` rows: an ``entry`` has a bit of ``members`` for each of 64."""
    return ngrams.groupBy(_bitset_index(n_entries).alias("entry")).agg(
        F.bit_or(_bitset_mask()).alias("members")
    )


def find_candidate_windows(
    texts: DataFrame, ngrams: DataFrame, max_set_entries: int
) -> DataFrame:
    """``row``, ``n_words``, ``start``, ``length`` and ``ngram`` of the windows whose hash is in the set of ``ngrams``.

    Every text also has a row for its start, with an empty ``ngram`` unless that is a hit; unlike null, that is a key
    which a join can shard. Nothing is shuffled here.
    """
    n_hashes, lengths = ngrams.agg(
        F.count_distinct("hash"), F.collect_set("length")
    ).first()
    n_entries = 2**58 if n_hashes <= max_set_entries else max_set_entries
    probes = [
        F.struct(F.lit(length).alias("length"), _window_hash(length).alias("hash"))
        for length in lengths or [1]
    ]
    starts = _with_words(texts).select(
        "*", _explode_window_starts(F.size("words") - min(lengths, default=1))
    )
    windows = starts.select("*", F.inline(F.array(*probes))).withColumn(
        "entry", _bitset_index(n_entries)
    )

    fits = F.col("start") + F.col("length") <= F.size("words")
    is_suspect = (F.col("members").bitwiseAND(_bitset_mask()) != 0) & fits
    probed = windows.join(
        F.broadcast(build_hash_bitset(ngrams, n_entries)), "entry", "left"
    )
    n_words = F.size("words").cast("long").alias("n_words")
    ngram = F.when(is_suspect, _window_ngram()).otherwise("").alias("ngram")
    return probed.filter(is_suspect | (F.col("start") == 0)).select(
        "row", n_words, "start", "length", ngram
    )


def _find_contamination(
    keyed: Keyed, benchmark: DataFrame, window: int, max_set_entries: int
) -> DataFrame:
    """Per ``row`` its ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``."""
    ngrams = materialize(extract_benchmark_ngrams(benchmark, window))
    suspects = materialize(
        find_candidate_windows(
            keyed.select(text=text_or_empty()), ngrams, max_set_entries
        )
    )

    # Spans and items are found apart, so that an n-gram's many occurrences aren't multiplied by its many items.
    known = materialize(
        ngrams.select("ngram", F.lit(True).alias("is_verified")).distinct()
    )
    places = F.when(
        F.col("is_verified"), F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    covered = (
        skew_join(suspects, known, ["ngram"], "left")
        .select("row", "n_words", F.explode_outer(places).alias("place"))
        .groupBy("row")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set("place")).alias("places"),
        )
    )
    occurring = materialize(
        suspects.filter(F.col("ngram") != "").select("row", "ngram").distinct()
    )
    items = skew_join(occurring, ngrams.select("ngram", "item_id"), ["ngram"])
    items = items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return covered.join(items.hint("merge"), "row", "left").select(
        "row",
        "n_words",
        F.size("places").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("places")).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """``words`` in place of ``text``. The one-row generator keeps the split from being repeated for every window."""
    return texts.withColumn(
        "words", F.explode(F.array(extract_terms(text_or_empty())))
    ).drop("text")


def _explode_window_starts(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).alias("start")


def _window_hash(length: int) -> Column:
    """The hash of ``length`` words from ``start``, or of as many as there are."""
    return F.xxhash64(
        *(F.get("words", F.col("start") + step) for step in range(length))
    )


def _window_ngram() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("length")))


def _bitset_index(n_entries: int) -> Column:
    return F.shiftrightunsigned("hash", 6) % n_entries


def _bitset_mask() -> Column:
    return F.expr("shiftleft(1L, int(hash & 63))")


def _positions_to_spans(places: Column) -> Column:
    """The ``start`` and ``stop`` of each run of consecutive numbers in an ascending array."""
    starts = F.filter(
        places, lambda place, i: ~F.get(places, i - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        places, lambda place, i: ~F.get(places, i + 1).eqNullSafe(place + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("stop")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def between_spans(pieces: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(pieces))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(pieces, start + 1, stop - start),
            )
        )

    # As the argument of a function, the pieces are cut once and not again for every span.
    pieces = F.array(
        F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    )
    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0),
        F.transform(pieces, between_spans)[0],
    )
