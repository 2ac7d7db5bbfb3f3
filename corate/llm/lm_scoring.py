"""Score documents with a neural language model trained on the corpus itself.

The model is class-based: the network predicts a token's class, or *symbol*, from the previous two. The most frequent
words each have a dedicated symbol, and all others are grouped by suffix. Within a symbol, word probabilities are
proportional to smoothed counts, with mass reserved for one unknown word. The vocabulary is therefore exact and grows
with the corpus, while the network size is configurable, from a thousand symbols up to one per word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.cluster import MAX_TASKS
from corate.llm.batches import (
    Words,
    binary_array,
    flatten_bytes,
    list_array,
    apply_text_udf,
    segment_sums,
    slice_text_batches,
)
from corate.llm.frames import Keyed, materialize, text_or_empty
from corate.llm.joins import salted_join
from corate.llm.log_bilinear import LogBilinear, TrainingSettings, build_examples

SMOOTHING = 0.1
ENDING_BYTES = 3
# Only words up to this length are sent to the executors, which also bounds the lookup table's size in bytes.
MAX_COMMON_WORD_BYTES = 32

# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
_END_TOKEN = b""
_SLICE_BYTES = 4 * 2**20
_SLICES_PER_COUNT = 8


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    settings: TrainingSettings = TrainingSettings(),
    max_common_words: int = 2_000_000,
) -> DataFrame:
    """Train on the documents where ``training`` is true (all by default), then score every ``text``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended. A null or blank text has only
    the EOS token. Duplicate rows are all counted, and identical texts get identical scores. Adds these columns:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training set);
    - ``score``, the log10 probability of the text under the model;
    - ``base_score``, the same under a smoothed unigram baseline, or 0 if there are no training documents.

    Words with a relative training frequency of at least 1 / ``max_common_words`` (so at most that many words) are
    looked up in memory, and all others through a join. This setting does not affect the counts.
    """
    keyed = Keyed.of(docs)
    texts = keyed.select(
        text=text_or_empty(), training=F.lit(True) if training is None else training
    )
    partial_counts = (
        texts.filter("training")
        .select("text")
        .mapInArrow(_count_batch_tokens, "word binary, count long")
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = Vocabulary.of(counts, max_common_words, settings)

    encoding = apply_text_udf(
        vocabulary.encode, Vocabulary.ENCODING, F.col("text"), limit=_SLICE_BYTES
    )
    encoded = materialize(
        texts.withColumn("encoding", encoding).select("row", "training", "encoding.*")
    )
    model = train(encoded.filter("training"), vocabulary, settings).normalised()

    def score_symbols(sequences: pa.Array) -> pa.Array:
        symbols, offsets = _unpack_symbols(sequences, len(vocabulary.masses))
        log_probs = segment_sums(
            model.log_probabilities(build_examples(symbols)), offsets
        ) / math.log(10)
        return pa.array(
            log_probs - segment_sums(np.log10(vocabulary.masses)[symbols], offsets)
        )

    # Multiples of 2^-32 sum exactly, so scores do not depend on the order in which rare words are aggregated.
    log_count = F.log10(F.col("count") + SMOOTHING) - math.log10(SMOOTHING)
    # A word outside the in-memory lookup can still be a hot key if it is long or only occurs in held-out documents.
    rare = encoded.select("row", F.explode("rare_words").alias("word"))
    rare = salted_join(rare, counts, ["word"], ["row"]).groupBy("row")
    rare = rare.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.rint(log_count * 2**32) / 2**32).alias("rare_log_counts"),
    )
    n_tokens = (
        F.octet_length("symbols") / _symbol_dtype(len(vocabulary.masses)).itemsize
    ).cast("long")
    scored = encoded.withColumns(
        {
            "n_tokens": n_tokens,
            "symbol_score": apply_text_udf(score_symbols, "double", F.col("symbols")),
        }
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    scores = scored.join(rare, "row", "left").select(
        "row",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(vocabulary.smoothed_total)).alias(
            "base_score"
        ),
        (log_counts + F.col("symbol_score")).alias("score"),
    )
    return keyed.attach(materialize(scores))


@dataclass(frozen=True)
class Vocabulary:
    """The subset of the training counts that is sent to the executors.

    ``words`` holds the common tokens: EOS first, then the rest by descending ``counts``. The first ``n_own`` have
    dedicated symbols. These are followed by one symbol per suffix in ``endings`` and a fallback symbol for all other
    suffixes. ``masses`` holds the smoothed count of each symbol.
    """

    ENCODING = (
        "symbols binary, n_common long, log_counts double, rare_words array<binary>"
    )

    words: pa.Array
    counts: np.ndarray
    n_own: int
    endings: pa.Array
    masses: np.ndarray
    n_tokens: int
    smoothed_total: float

    @classmethod
    def of(
        cls, counts: DataFrame, max_common_words: int, settings: TrainingSettings
    ) -> "Vocabulary":
        """Build the vocabulary from a materialized DataFrame of every ``word`` and its ``count``."""
        is_eos = F.col("word") == F.lit(_END_TOKEN)
        totals = counts.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_eos, F.col("count")))
        ).first()
        n_tokens, n_types, n_texts = (total or 0 for total in totals)
        is_common = (F.col("count") >= n_tokens / max_common_words) & (
            F.length("word") <= MAX_COMMON_WORD_BYTES
        )
        common = (
            counts.filter(is_common & ~is_eos)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        words = pa.concat_arrays(
            [pa.array([_END_TOKEN]), common["word"].combine_chunks().cast(pa.binary())]
        )
        common_counts = np.append(n_texts, common["count"])
        n_top = 1 + len(common[: settings.word_symbols])

        count = F.col("count")
        cutoff = int(common_counts[n_top - 1]) if n_top > 1 else n_tokens + 1
        is_top_word = is_common & (
            (count > cutoff)
            | ((count == cutoff) & (F.col("word") <= words[n_top - 1].as_py()))
        )
        tail_words = counts.filter(~is_top_word & ~is_eos)
        by_suffix = tail_words.groupBy(
            F.substring("word", -ENDING_BYTES, ENDING_BYTES).alias("ending")
        )
        suffixes = by_suffix.agg(
            (F.sum("count") + SMOOTHING * F.count("*")).alias("mass")
        )
        suffixes = (
            suffixes.orderBy(F.desc("mass"), "ending")
            .limit(settings.ending_symbols)
            .toArrow()
        )
        masses = np.append(common_counts[:n_top] + SMOOTHING, suffixes["mass"])
        masses = np.append(
            masses, max(n_tokens + SMOOTHING * n_types - masses.sum(), 0)
        )
        masses[n_top:] += SMOOTHING
        total = n_tokens + SMOOTHING * (n_types + 1)
        return cls(
            words,
            common_counts,
            n_top,
            suffixes["ending"].combine_chunks(),
            masses,
            n_tokens,
            total,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as symbols and token count statistics, treating all but the common words as unknown."""
        words = Words.of(pc.ascii_lower(texts))
        encoded = pa.concat_arrays(
            [pa.array([_END_TOKEN]), words.values()]
        ).dictionary_encode()
        dictionary = encoded.dictionary
        token_ids = np.insert(np.asarray(encoded.indices)[1:], words.offsets[1:], 0)
        offsets = words.offsets + np.arange(len(words.offsets))

        ranks = np.asarray(
            pc.index_in(dictionary, self.words).fill_null(len(self.words))
        )
        suffix_ids = pc.index_in(
            pc.binary_slice(dictionary, -ENDING_BYTES, 2**31 - 1), self.endings
        )
        symbols = np.where(
            ranks < self.n_own,
            ranks,
            self.n_own + np.asarray(suffix_ids.fill_null(len(self.endings))),
        )
        counts = np.append(self.counts, 0)[ranks]
        rare_positions = np.flatnonzero((ranks == len(self.words))[token_ids])
        symbols = symbols.astype(_symbol_dtype(len(self.masses)))
        columns = [
            binary_array(symbols[token_ids], symbols.itemsize * offsets),
            segment_sums((counts > 0)[token_ids], offsets, np.int64),
            segment_sums(np.log10(counts + SMOOTHING)[token_ids], offsets),
            list_array(
                dictionary.take(token_ids[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["symbols", "n_common", "log_counts", "rare_words"]
        )


def train(
    sequences: DataFrame, vocabulary: Vocabulary, settings: TrainingSettings
) -> LogBilinear:
    """Train on every ``symbols`` sequence once per epoch. Only the averaged weights are collected to the driver."""
    model = LogBilinear.untrained(vocabulary.masses / vocabulary.masses.sum(), settings)
    n_tasks = min(
        vocabulary.n_tokens // (settings.syncs * settings.tokens_per_task) + 1,
        MAX_TASKS,
    )
    learning_rates = np.geomspace(
        settings.first_rate, settings.last_rate, settings.epochs * settings.syncs
    )
    for sync, rate in enumerate(learning_rates):
        shard = sequences.filter(
            F.pmod(F.xxhash64("row"), settings.syncs) == sync % settings.syncs
        )
        partitioned = shard.select("row", F.col("symbols").alias("text")).repartition(
            n_tasks, "row"
        )
        train_partition = partial(
            _train_task, model=model, rate=rate, settings=settings, sync=sync
        )
        task_weights = partitioned.sortWithinPartitions(F.xxhash64("row")).mapInArrow(
            train_partition, "line long, n_seen long, weights array<float>"
        )
        means = [
            F.sum(F.col("weights")[i] * F.col("n_seen")) / F.sum("n_seen")
            for i in range(settings.dimensions)
        ]
        averaged = task_weights.groupBy("line").agg(*means).toArrow().sort_by("line")
        if len(averaged):
            model = LogBilinear(
                model.frequencies,
                np.column_stack(averaged.columns[1:]).astype(np.float32),
            )
    return model


def _train_task(
    batches: Iterator[pa.RecordBatch],
    model: LogBilinear,
    rate: float,
    settings: TrainingSettings,
    sync: int,
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng([settings.seed, sync, TaskContext.get().partitionId()])
    chunks = (
        _unpack_symbols(batch["text"], len(model.frequencies))[0]
        for batch in slice_text_batches(batches)
    )
    model, n_seen = model.trained(chunks, rate, settings, rng)
    if n_seen:
        n_rows, dim = model.weights.shape
        weights = list_array(model.weights.ravel(), np.arange(n_rows + 1) * dim)
        yield pa.record_batch(
            {
                "line": np.arange(n_rows),
                "n_seen": np.full(n_rows, n_seen),
                "weights": weights,
            }
        )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(batch: pa.RecordBatch) -> pa.Table:
        eos_tokens = pa.repeat(_END_TOKEN, len(batch))
        tokens = pa.chunked_array(
            [Words.of(pc.ascii_lower(batch["text"])).values(), eos_tokens]
        )
        return pa.table(tokens.value_counts().flatten(), ["word", "count"])

    slice_counts = map(count_tokens, slice_text_batches(batches, _SLICE_BYTES))
    while partial_counts := list(islice(slice_counts, _SLICES_PER_COUNT)):
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns(["word", "count"]).to_batches()


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype(np.uint16 if n_symbols <= 2**16 else np.uint32)


def _unpack_symbols(
    sequences: pa.Array, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = flatten_bytes(sequences), _symbol_dtype(n_symbols)
    return data.view(dtype), offsets // dtype.itemsize
