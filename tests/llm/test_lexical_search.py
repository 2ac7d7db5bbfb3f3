"""Test BM25 search against brute-force integer scoring of every pair, using synthetic items and documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corate.llm.lexical_search import (
    Bm25Params,
    ItemBatch,
    TileLimits,
    top_k_documents,
    search_documents,
)
from tests.llm.brute_force import terms
from tests.llm.corpora import generate_text, table

DOCS = "doc_id long, text string"
ITEMS = "item_id string, text string"


def brute_force_search(docs, items, k, bm25):
    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(terms(text)))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_document(query_terms, counts):
        length_norm = 100 - bm25.b + bm25.b * counts.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            w
            * (10**10 * counts[term] // (10**4 * counts[term] + bm25.k1 * length_norm))
            for term, w in idf.items()
        )

    for item_id, text in set(items):
        query_terms = set(terms(text))
        scores = [
            (-score_document(query_terms & counts.keys(), counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        ]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if neg_score
        )


def search(spark, docs, items, *settings):
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "item", "terms", "batch", "length", "position"],
        F.lit("extra"),
    )
    input_dfs = table(spark, docs, DOCS).withColumns(conflicting_columns), table(
        spark, items, ITEMS
    ).withColumns(conflicting_columns)
    return Counter(map(tuple, search_documents(*input_dfs, *settings).collect()))


@pytest.mark.parametrize(
    "settings",
    [
        (50, Bm25Params()),
        (7, Bm25Params(k1=120, b=75), TileLimits(items=2, terms=5, documents=16), 1000),
    ],
    ids=["one tile", "many tiles and batches"],
)
def test_rankings_match_brute_force_with_ties_and_edge_cases(spark, settings):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(1, 80), rng.choice(["en", "fr"]))
        for _ in range(120)
    ]
    texts += [texts[0]] * 70 + [
        None,
        "",
        "?!",
        "TH th Th, É é 𝄞 42",
        generate_text(rng, 100_000),
        "x" * 100_000,
    ]
    docs = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    docs += [
        docs[0],
        (docs[1][0], "th é"),
        (None, texts[0]),
        (None, None),
        (-(2**63), texts[0]),
    ]
    items = [
        (f"item {n}", generate_text(rng, 12, lang))
        for n, lang in enumerate(["en", "fr", "en", "en"])
    ]
    items += [
        ("copy", texts[0]),
        ("odd", "tH É 𝄞-42"),
        ("odd", "é"),
        ("odd", "é"),
        (None, "ing"),
    ]
    items += [
        ("unknown", "zzz"),
        ("null", None),
        ("empty", " . "),
        ("long", generate_text(rng, 5000)),
    ]
    assert search(spark, docs, items, *settings) == Counter(
        brute_force_search(docs, items, *settings[:2])
    )


@pytest.mark.parametrize(
    "docs, items", [([], [("a", "b")]), ([(0, "b")], []), ([(0, None)], [("a", "b")])]
)
def test_returns_no_results_when_either_input_has_no_terms(spark, docs, items):
    assert not search(spark, docs, items)


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = [(n, "common") for n in range(600)] + [(600, "common rare")]
    assert [row[2] for row in search(spark, docs, [("a", "common rare")])] == [600]


def test_scores_are_exact_beyond_double_precision():
    rng, n_terms = np.random.default_rng(0), 3000
    weights = rng.integers(10**8, 10**9, n_terms)
    counts = rng.integers(1, 9, (3, n_terms)).tolist()
    batch = ItemBatch(
        np.array([0]), np.arange(n_terms), np.array([0, n_terms]), weights
    )
    postings = {
        "doc_id": [0, 1, 2],
        "terms": [list(range(n_terms))] * 3,
        "counts": counts,
        "norm": [7777] * 3,
    }
    (actual,) = top_k_documents(batch, [pa.record_batch(postings)], 3, TileLimits())
    expected = [
        sum(
            w * (10**10 * tf // (10**4 * tf + 7777))
            for w, tf in zip(weights.tolist(), term_freqs)
        )
        for term_freqs in counts
    ]
    assert min(expected) > 2**53 and actual["score"].to_pylist() == sorted(
        expected, reverse=True
    )
