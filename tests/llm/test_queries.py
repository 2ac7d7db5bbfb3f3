"""Validate queries on the sample tables using reference SQL, brute force, a round trip and held-out accuracy."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from corate.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, queries_sql.WORD_DEDUP_SQL),
        (queries.exact_top_k, queries_sql.TOP_INNER_PRODUCTS_SQL),
        (queries.benchmark_contamination, queries_sql.DECONTAMINATION_SQL),
        (queries.hard_negatives, queries_sql.HARD_NEGATIVES_SQL),
        (queries.benchmark_search, queries_sql.BM25_TOP_K_SQL),
    ],
    ids=[
        "substring_dedup",
        "exact_top_k",
        "benchmark_contamination",
        "hard_negatives",
        "benchmark_search",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        assert collect_sorted_rows(query(spark, medium_dir)) == sorted(
            connection.sql(statement).fetchall()
        )


def test_suffix_array_dedup_digests_match_brute_force(spark, small_dir, sample):
    expected = zip(
        sample["doc_id"], brute_force.without_repeated_bytes(sample["text"], 200)
    )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, small_dir)) == [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected
    ]


def test_hex_fingerprints_and_components_match_brute_force(spark, small_dir, sample):
    ids = sample["doc_id"]
    fingerprints = [brute_force.shingle_simhash(text) for text in sample["text"]]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, small_dir)) == [
        (doc_id, f"{fingerprint % 2**64:016x}", ids[root])
        for doc_id, fingerprint, root in zip(
            ids, fingerprints, brute_force.find_connected_components(fingerprints, 3)
        )
    ]


def test_bpe_round_trip_is_lossless(spark, small_dir, sample):
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in sample["text"]]
    result = queries.bpe_round_trip(spark, small_dir)
    assert collect_sorted_rows(result, "doc_id", "decoded_sha256") == list(
        zip(sample["doc_id"], digests)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = queries.lm_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_language_id_labels_all_pages_and_documents_with_high_accuracy(
    spark, small_dir, sample
):
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    expected = {(None, page["page_id"]): page["url"].split("/")[3] for page in pages}
    expected |= {
        (doc_id, None): lang for doc_id, lang in zip(sample["doc_id"], sample["lang"])
    }
    rows = queries.language_id(spark, small_dir).collect()
    assert len(rows) == len(expected)
    assert sum(
        row.language == expected[row.doc_id, row.page_id] for row in rows
    ) > 0.98 * len(expected)


def test_source_mix_is_proportional_to_sqrt_of_source_size(spark, tmp_path):
    sizes = {"large": 9000, "small": 1000}
    rows = [
        (n * size, "text", "en", source, 4)
        for source, size in sizes.items()
        for n in range(size)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    source_counts = dict(
        queries.source_mix(spark, str(tmp_path)).groupBy("source").count().collect()
    )
    assert source_counts == pytest.approx({"large": 7500, "small": 2500}, rel=0.06)


def test_language_id_returns_no_rows_for_empty_input(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "pages": "page_id long, url string, html string",
    }.items():
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.language_id(spark, str(tmp_path)).collect() == []
