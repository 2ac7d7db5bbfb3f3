import random
from collections import Counter

import pytest

from corate.llm.fingerprints import fingerprint_documents, find_near_fingerprints
from tests.llm.brute_force import term_simhash
from tests.llm.corpora import (
    hamming_distance,
    generate_clustered_fingerprints,
    documents,
    generate_text,
    uses_python_udf,
    table,
    generate_texts_with_duplicates,
)


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *generate_texts_with_duplicates(0),
        "Tied VOTE",
        generate_text(random.Random(0), 100_000) + " last",
    ]
    result_df = fingerprint_documents(documents(spark, texts))
    assert [row.fingerprint for row in result_df.orderBy("doc_id").collect()] == [
        term_simhash(text) for text in texts
    ]
    assert not uses_python_udf(result_df)


def test_deduplicates_only_rows_with_same_id_and_text(spark):
    docs_df = documents(
        spark, ["a", "a", "b", "c", "d"], ids=[1, 1, 1, None, None]
    ).withColumnRenamed("lang", "weight")
    actual = fingerprint_documents(docs_df, keep=["doc_id", "weight"]).collect()
    expected = [
        (doc_id, "en", term_simhash(text))
        for doc_id, text in [(1, "a"), (1, "b"), (None, "c"), (None, "d")]
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("radius, shard_size", [(3, 500), (3, 7), (6, 50), (0, 500)])
def test_finds_each_neighbour_within_radius_exactly_once(spark, radius, shard_size):
    values = generate_clustered_fingerprints(radius)
    fingerprints_df = table(
        spark, [(value,) for value in [*values, *values[:9], None]], "fingerprint long"
    )
    result_df = find_near_fingerprints(fingerprints_df, radius, shard_size)
    actual = sorted(
        (row.fingerprint, neighbour)
        for row in result_df.collect()
        for neighbour in row.near
    )
    assert actual == [
        (a, b) for a in values for b in values if 0 < hamming_distance(a, b) <= radius
    ]
    assert not uses_python_udf(result_df)


def test_empty_input_returns_no_fingerprints_or_neighbours(spark):
    fingerprints_df = fingerprint_documents(documents(spark, []))
    assert (
        fingerprints_df.isEmpty() and find_near_fingerprints(fingerprints_df).isEmpty()
    )
