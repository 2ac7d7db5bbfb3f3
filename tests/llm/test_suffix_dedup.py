import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm import bwt
from corate.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import documents, generate_text, generate_texts_with_duplicates


def collect_results(df):
    return [
        (
            row.n_bytes,
            row.n_removed,
            [tuple(span) for span in row.removed_spans],
            bytes(row.kept_bytes),
        )
        for row in df.orderBy("doc_id").collect()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=60), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_merge_bwts_sorts_rotations_and_computes_common_prefix_lengths(shards, depth):
    shards = [bytes([*shard, 0]) for shard in shards]
    transforms, suffix_arrays = zip(
        *(bwt.compute_bwt(np.frombuffer(shard, np.uint8)) for shard in shards)
    )
    for shard, suffix_array in zip(shards, suffix_arrays):
        assert list(suffix_array) == sorted(
            range(len(shard)), key=lambda pos: shard[pos:]
        )

    prefixes = [
        (shard * (depth + 1))[pos : pos + depth]
        for shard, suffix_array in zip(shards, suffix_arrays)
        for pos in suffix_array
    ]
    merged = bwt.merge_bwts(transforms, depth)
    assert list(merged.interleave) == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    prefixes.sort()
    for prev_prefix, prefix, common_length in zip(
        prefixes, prefixes[1:], merged.common_prefix[1:]
    ):
        assert prev_prefix[:common_length] == prefix[:common_length]
        assert (common_length == depth) == (prev_prefix == prefix)


@pytest.mark.parametrize(
    "length, pieces_per_core", [(200, 1000), (200, 2), (31, 3), (8, 1000)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, pieces_per_core):
    texts = generate_texts_with_duplicates(length)
    result = remove_repeated_bytes(documents(spark, texts), length, pieces_per_core)
    assert collect_results(result) == without_repeated_bytes(texts, length)


@pytest.mark.parametrize(
    "length, pieces_per_core", [(200, 1000), (200, 2), (31, 3), (8, 1000)]
)
def test_keep_first_matches_brute_force(spark, length, pieces_per_core):
    texts = [
        *generate_texts_with_duplicates(length),
        "abc" * 400,
        "bca" * 300,
        "q" * 900,
        None,
        "",
    ]
    result = remove_repeated_bytes(
        documents(spark, texts), length, pieces_per_core, keep_first=True
    )
    assert collect_results(result) == without_repeated_bytes(
        texts, length, keep_first=True
    )


def test_keep_first_prefers_smallest_id_and_keeps_one_copy_with_null_or_duplicate_ids(
    spark,
):
    passage = generate_text(random.Random(5), 60)

    def deduplicate_copies(ids):
        result = remove_repeated_bytes(
            documents(spark, [passage] * len(ids), ids=ids), keep_first=True
        )
        return [
            (row.doc_id, row.kept_text) for row in result.collect() if row.kept_text
        ]

    assert deduplicate_copies([2**63 - 1, 1 - 2**63, -(2**63), 0]) == [
        (-(2**63), passage)
    ]
    assert [text for _, text in deduplicate_copies([1, 1, None])] == [passage]
    assert deduplicate_copies([]) == []


def test_match_requires_min_length_within_single_document(spark):
    rng = random.Random(1)
    short = generate_text(rng, 99)[:199]
    exact = generate_text(rng, 99)[:200]
    split = generate_text(rng, 99)[:300]
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        f"7{exact}8",
        split,
        split[:150],
        split[150:],
    ]
    kept_texts = [
        row.kept_text
        for row in remove_repeated_bytes(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert kept_texts == [*texts[:2], "56", "78", *texts[4:]]


def test_kept_text_drops_partially_removed_utf8_characters(spark):
    shared = generate_text(random.Random(2), 60)
    # In UTF-8, é shares its last byte with ũ and its first with è, so the match splits a character at each end.
    first, _ = (
        remove_repeated_bytes(documents(spark, [f"aé{shared}éb", f"cũ{shared}èd"]))
        .orderBy("doc_id")
        .collect()
    )
    assert bytes(first.kept_bytes) == b"a\xc3\xa9b"
    assert first.kept_text == "ab"


def test_removes_duplicates_at_end_of_very_long_texts(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 250_000)
    suffix = generate_text(rng, 50)
    texts = [f"{long_text}#{suffix}", f"+{suffix}", "z" * 300_000]
    kept_texts = [
        row.kept_text
        for row in remove_repeated_bytes(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert kept_texts == [f"{long_text}#", "+", ""]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rng = random.Random(4)
    duplicate_text, *unique_texts = (generate_text(rng, 60) for _ in range(4))
    result = remove_repeated_bytes(
        documents(
            spark,
            [duplicate_text, duplicate_text, *unique_texts],
            ids=[1, 1, 1, None, None],
        )
    )
    assert Counter(row.kept_text for row in result.collect()) == Counter(
        ["", "", *unique_texts]
    )
