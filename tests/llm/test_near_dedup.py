import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm.bk_tree import BkTree
from corate.llm.components import connected_components
from corate.llm.hamming import build_table_masks
from corate.llm.near_dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.brute_force import find_connected_components, shingle_simhash
from tests.llm.corpora import (
    hamming_distance,
    generate_clustered_fingerprints,
    documents,
    table,
    generate_texts_with_duplicates,
    words,
)


@pytest.mark.parametrize("radius", [0, 3, 10, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius)
    nodes = fingerprints[::2]
    queries = fingerprints[::3]
    matches = BkTree.build(np.array(nodes + nodes)).search(np.array(queries), radius)
    assert sorted(zip(*matches.tolist())) == [
        (a, b) for a in queries for b in nodes if hamming_distance(a, b) <= radius
    ]


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 63), max_size=6), st.sampled_from([0, 10**5, 10**8, 10**11])
)
def test_at_least_one_table_mask_excludes_all_differing_bits(bits, n_fingerprints):
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        diff_mask & mask == 0 for mask in build_table_masks(len(bits), n_fingerprints)
    )


def test_components_of_sharded_edges_match_brute_force(spark):
    fingerprints = generate_clustered_fingerprints(1)
    edges_df = build_fingerprint_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"),
        3,
        shard_size=40,
    )
    expected = {
        fingerprints[idx]: fingerprints[root]
        for idx, root in enumerate(find_connected_components(fingerprints, 3))
        if root < idx
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_connected_components_resolves_long_chain_to_single_root(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = table(
        spark,
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:])],
        "node long, root long",
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 200)
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rng, texts = random.Random(0), generate_texts_with_duplicates(0)
    edited_words = words(rng, 600)
    for _ in range(30):
        edited_words[rng.randrange(600)] = "edit"
        texts.append(" ".join(edited_words))
    texts += ["Two WORDS", "two\twords", "É", "é", "one two three four"]
    fingerprints = [shingle_simhash(text) for text in texts]
    labels = find_connected_components(fingerprints, 3)
    result = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.fingerprint, row.component_id) for row in result] == list(
        zip(fingerprints, labels)
    )
    assert [row.doc_id for row in result if row.is_first] == sorted(set(labels))
    assert len(set(labels)) < len(set(fingerprints))


def test_simhash_counts_every_shingle_in_long_texts(spark):
    rng = random.Random(1)
    texts = [
        " ".join(words(rng, 20_000)),
        None,
        *("same " * n for n in (257, 258, 259, 600)),
        "",
        "x" * 999 + " y",
    ]
    result = (
        near_duplicate_groups(documents(spark, texts).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint for row in result] == [
        shingle_simhash(text) for text in texts
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs = documents(
        spark,
        ["a b c", "a b c", "A B C", "d e f", "d e f", None, ""],
        ids=[5, 5, None, None, None, 8, 7],
    )
    deduplicated = [
        (row.doc_id, row.text)
        for row in drop_near_duplicates(docs).orderBy("text").collect()
    ]
    assert deduplicated == [(7, ""), (5, "a b c"), (None, "d e f")]
