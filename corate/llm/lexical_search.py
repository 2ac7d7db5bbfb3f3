"""BM25 search of a corpus for benchmark items, using tiled dense matrix multiplication.

A score is the sum, over an item's terms, of the term's IDF weight times its impact in the document. A small group of
items has a small combined vocabulary, so both their weights and the impacts of those terms in a block of documents fit
in small dense tiles. BLAS multiplies the two in double precision. Weights and impacts are integers, and the tile width
is capped so that no partial sum reaches 2^53, which makes the product exact regardless of summation order.

The corpus is never shuffled. Each task maintains a running top-k per item, and only those results are merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import (
    flat_values,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_text_batches,
)
from corate.llm.frames import materialize, text_or_empty
from corate.llm.terms import extract_batch_terms, extract_terms
from corate.operators.ranking import add_running_total, top_k_skew_aware

# Fixed-point scale for impacts (saturated term frequencies).
IMPACT_SCALE = 10**6
MAX_EXACT_DOUBLE_INT = 2**53

ITEM_BATCH_BYTES = 16 * 2**20
_RESULT_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters scaled by 100: ``k1`` for term frequency saturation and ``b`` for length normalisation."""

    k1: int = 200
    b: int = 50

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 can't be negative, and b must be between 0 and 100.")


@dataclass(frozen=True)
class TileLimits:
    """Maximum items, terms and documents per tile. These bound task memory and don't affect results."""

    items: int = 64
    terms: int = 2048
    documents: int = 1024


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25Params = Bm25Params(),
    tiling: TileLimits = TileLimits(),
    item_batch_bytes: int = ITEM_BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 score for each item.

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Let N be the number of documents with at least one term, L their total length in terms, and df a term's document
    frequency. The term's weight is floor(1000 * ln((2N + 2) / (2 * df + 1))). In a document of length n with term
    frequency tf, its impact is 10^6 * tf / (tf + k1 * m / 10^4) with m = 100 - b + b * n * N / L, both divisions
    rounding down. An item's terms are deduplicated, and ties go to the smaller ``doc_id``.

    Texts are not truncated, and null texts have no terms. Either input may be empty, and extra columns are ignored.
    Every row of ``docs`` counts towards the corpus statistics, but rows with a null id are never returned. Each
    distinct (``item_id``, ``text``) pair in ``items`` is ranked separately, even if the id is null or duplicated.

    Items are broadcast in batches that exceed ``item_batch_bytes`` by at most one item. Each batch requires one scan
    of the corpus.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    items = _batch_items(items, item_batch_bytes)
    batch_ids = sorted(row.batch for row in items.select("batch").distinct().collect())
    candidates = [
        _search_batch(texts, items.filter(F.col("batch") == batch_id), k, bm25, tiling)
        for batch_id in batch_ids
    ]
    candidates = (
        reduce(DataFrame.union, candidates)
        if candidates
        else spark.createDataFrame([], _RESULT_SCHEMA)
    )
    top_k = top_k_skew_aware(candidates, ["item"], [F.desc("score"), "doc_id"], k)
    results = top_k.join(items.select("item", "item_id").hint("merge"), "item")
    return results.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def _batch_items(items: DataFrame, batch_bytes: int) -> DataFrame:
    """Return a surrogate key ``item``, ``item_id``, distinct ``terms`` and a ``batch`` id for each item with terms."""
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    terms = F.array_distinct(extract_terms(F.col("text"))).alias("terms")
    indexed = materialize(
        distinct_items.select(
            "item_id", terms, F.monotonically_increasing_id().alias("item")
        )
    )
    n_bytes = F.octet_length(F.concat_ws("", "terms")) + 8 * F.size("terms").cast(
        "long"
    )
    with_offsets = add_running_total(
        indexed.filter(F.size("terms") > 0).withColumn("all", F.lit(0)),
        ["all"],
        ["item"],
        n_bytes,
    )
    return materialize(
        with_offsets.select(
            "item",
            "item_id",
            "terms",
            F.floor(F.col("position") / batch_bytes).alias("batch"),
        )
    )


def _search_batch(
    texts: DataFrame, items: DataFrame, k: int, bm25: Bm25Params, tiling: TileLimits
) -> DataFrame:
    """Return the per-partition top ``k`` documents for each item in a size-bounded batch."""
    sc = texts.sparkSession.sparkContext
    items = items.select("item", "terms").toArrow()
    item_terms = items["terms"].combine_chunks()
    encoded = item_terms.flatten().dictionary_encode()
    vocabulary = sc.broadcast(encoded.dictionary.cast(pa.binary()))
    postings = materialize(_build_postings(texts, vocabulary))
    vocabulary.destroy()

    n_docs, n_terms = postings.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = dict(
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    weights = np.array(
        [
            idf_weight(doc_freqs.get(term_id, 0), n_docs)
            for term_id in range(len(encoded.dictionary))
        ]
    )
    offsets = lengths_to_offsets(np.asarray(item_terms.value_lengths()))
    batch = sc.broadcast(
        ItemBatch(
            np.asarray(items["item"]), np.asarray(encoded.indices), offsets, weights
        )
    )

    def search_partition(
        documents: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return top_k_documents(batch.value, documents, k, tiling)

    # Cast to decimal because document length times document count can overflow 64 bits.
    norm = F.expr(
        f"{bm25.k1} * ({100 - bm25.b} + CAST(length AS decimal(12)) * {bm25.b * n_docs} div {n_terms or 1})"
    )
    searchable = postings.filter(
        F.col("doc_id").isNotNull() & (F.size("terms") > 0)
    ).withColumn("norm", norm)
    candidates = materialize(searchable.mapInArrow(search_partition, _RESULT_SCHEMA))
    batch.destroy()
    return candidates


def idf_weight(doc_freq: int, n_docs: int) -> int:
    """Return the inverse document frequency scaled by 1000. The result is never negative."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def _build_postings(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` (as ids) and their ``counts`` for each document with terms."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size = len(vocabulary.value)
        for batch in slice_text_batches(batches, limit=4 * 2**20):
            tokens = extract_batch_terms(batch["text"])
            term_ids = np.asarray(
                pc.index_in(tokens.values(), vocabulary.value).fill_null(-1)
            )
            doc_term_keys, counts = np.unique(
                (offsets_to_segment_ids(tokens.offsets) * vocab_size + term_ids)[
                    term_ids >= 0
                ],
                return_counts=True,
            )
            offsets = np.searchsorted(
                doc_term_keys, np.arange(len(batch) + 1) * vocab_size
            )
            list_columns = (
                list_array(values.astype(np.int32), offsets)
                for values in (doc_term_keys % vocab_size, counts)
            )
            columns = [
                batch["doc_id"],
                pa.array(np.diff(tokens.offsets)),
                *list_columns,
            ]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    postings = texts.mapInArrow(
        count_terms, "doc_id long, length long, terms array<int>, counts array<int>"
    )
    return postings.filter(F.col("length") > 0)


@dataclass(frozen=True)
class ItemBatch:
    """Items in CSR layout: item i has key ``items[i]`` and ``terms`` from ``offsets[i]``, which index ``weights``."""

    items: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray


def top_k_documents(
    batch: ItemBatch, documents: Iterable[pa.RecordBatch], k: int, tiling: TileLimits
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` documents for each item from one partition's postings."""
    width = min(
        tiling.terms,
        (MAX_EXACT_DOUBLE_INT - 1) // (IMPACT_SCALE * max(1, int(batch.weights.max()))),
    )
    item_tiles = [
        _ItemTile(batch, start, tiling.items, k)
        for start in range(0, len(batch.items), tiling.items)
    ]
    for postings in documents:
        for start in range(0, len(postings), tiling.documents):
            document_tile = _DocumentTile(postings.slice(start, tiling.documents))
            for item_tile in item_tiles:
                item_tile.keep_best(
                    item_tile.scores(document_tile, width), document_tile.ids
                )
    for item_tile in item_tiles:
        yield item_tile.result()


class _DocumentTile:
    """Sparse term impacts for a block of documents, sorted by term so they can be densified for any vocabulary."""

    def __init__(self, postings: pa.RecordBatch):
        (terms, offsets), counts = flat_values(postings["terms"]), flat_values(
            postings["counts"]
        )[0].astype(np.int64)
        doc_indices = offsets_to_segment_ids(offsets)
        order = np.argsort(terms)
        # The norm is k1 * m, in units of 10^-4. uint64 avoids overflow for the term counts of texts up to 2 GB.
        divisors = (
            10**4 * counts + np.asarray(postings["norm"])[doc_indices]
        ).astype(np.uint64)
        impacts = 10**4 * IMPACT_SCALE * counts.astype(np.uint64) // divisors
        self.ids = np.asarray(postings["doc_id"])
        self.terms = terms[order]
        self.owners = doc_indices[order]
        self.impacts = impacts[order]

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense impact matrix with one row per vocabulary term and one column per document."""
        starts = np.searchsorted(self.terms, vocabulary)
        lengths = np.searchsorted(self.terms, vocabulary, "right") - starts
        entries = concat_ranges(starts, lengths)
        tile = np.zeros((len(vocabulary), len(self.ids)))
        tile[
            offsets_to_segment_ids(lengths_to_offsets(lengths)), self.owners[entries]
        ] = self.impacts[entries]
        return tile


class _ItemTile:
    """A block of items with their combined vocabulary and running top-k documents."""

    def __init__(self, batch: ItemBatch, start: int, size: int, k: int):
        offsets = batch.offsets[start : start + size + 1]
        self.items = batch.items[start : start + size]
        self.rows = offsets_to_segment_ids(offsets)
        self.vocabulary, self.columns = np.unique(
            batch.terms[offsets[0] : offsets[-1]], return_inverse=True
        )
        self.weights = batch.weights[self.vocabulary]
        # Empty slots hold score 0 and the minimum id, so only a positive score can fill them.
        self.best_scores = np.zeros((len(self.items), k), np.int64)
        self.best_ids = np.full((len(self.items), k), np.iinfo(np.int64).min)

    def scores(self, documents: _DocumentTile, width: int) -> np.ndarray:
        """Return the item-by-document scores, summing partial products of at most ``width`` terms as integers."""
        scores = np.zeros((len(self.items), len(documents.ids)), np.int64)
        for start in range(0, len(self.vocabulary), width):
            vocabulary = self.vocabulary[start : start + width]
            in_slice = (start <= self.columns) & (self.columns < start + width)
            weights = np.zeros((len(self.items), len(vocabulary)))
            weights[self.rows[in_slice], self.columns[in_slice] - start] = self.weights[
                self.columns[in_slice]
            ]
            scores += (weights @ documents.dense(vocabulary)).astype(np.int64)
        return scores

    def keep_best(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile of scores into the running top-k. Ties with the tile's k-th score are broken by document id."""
        k = self.best_scores.shape[1]
        kth_score = self.best_scores[:, -1:]
        kth_id = self.best_ids[:, -1:]
        is_candidate = (scores > kth_score) | (
            (scores == kth_score) & (doc_ids < kth_id)
        )
        rows_to_prune = np.flatnonzero(is_candidate.sum(axis=1) > k)
        if len(rows_to_prune):
            is_candidate[rows_to_prune] &= (
                scores[rows_to_prune]
                >= np.partition(scores[rows_to_prune], -k, axis=1)[:, -k, None]
            )
        rows, columns = np.nonzero(is_candidate)
        item_indices = np.concatenate([np.arange(len(self.items)).repeat(k), rows])
        scores = np.append(self.best_scores, scores[rows, columns])
        doc_ids = np.append(self.best_ids, doc_ids[columns])
        top_k_positions = lengths_to_offsets(np.bincount(item_indices))[
            :-1, None
        ] + np.arange(k)
        top_k_indices = np.lexsort((doc_ids, -scores, item_indices))[top_k_positions]
        self.best_scores, self.best_ids = scores[top_k_indices], doc_ids[top_k_indices]

    def result(self) -> pa.RecordBatch:
        rows, slots = np.nonzero(self.best_scores)
        columns = [
            self.items[rows],
            self.best_ids[rows, slots],
            self.best_scores[rows, slots],
        ]
        return pa.record_batch(columns, ["item", "doc_id", "score"])
