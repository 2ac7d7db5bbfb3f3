"""Test benchmark decontamination against a brute-force n-gram search, using synthetic items and documents."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corate.llm import decontamination, queries
from corate.llm.decontamination import (
    extract_benchmark_ngrams,
    drop_contaminated,
    build_hash_bitset,
    remove_benchmark_spans,
)
from tests.llm.brute_force import TERM_PATTERN, terms
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    uses_python_udf,
    table,
)
from tests.support import get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
CONFLICTING_COLUMNS = [
    "row",
    "words",
    "start",
    "length",
    "ngram",
    "hash",
    "entry",
    "members",
    "item_id",
    "places",
]


def brute_force_decontaminate(text, items, window):
    doc_terms = terms(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_terms = terms(item_text)
        ngram_size = min(window, len(item_terms))
        ngrams = {
            tuple(item_terms[i : i + ngram_size])
            for i in range(len(item_terms) - ngram_size + 1)
        }
        for i in range(len(doc_terms) - ngram_size + 1 if item_terms else 0):
            if tuple(doc_terms[i : i + ngram_size]) in ngrams:
                hits.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    spans = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    offsets = [0, *(match.start() for match in TERM_PATTERN.finditer(text or "")), None]
    kept_text = "".join(
        (text or "")[offsets[i] : offsets[i + 1]]
        for i in range(len(doc_terms) + 1)
        if i - 1 not in hits
    )
    return (
        len(doc_terms),
        len(hits),
        tuple(spans),
        tuple(sorted(item_ids - {None})),
        kept_text,
    )


def to_result_tuple(row):
    return (
        row.n_words,
        row.n_hit,
        tuple(map(tuple, row.hit_spans)),
        tuple(row.item_ids),
        row.kept_text,
    )


@pytest.fixture(scope="module")
def items():
    rng = random.Random(0)
    long_items = [
        (n, generate_text(rng, 30, lang))
        for n, lang in zip([2, 10, 100], ["en", "de", "fr"])
    ]
    short_items = [
        (7, "What's 2+2?"),
        (8, "Zyzzyva"),
        (9, "ÉCOLE 𝄞 Straße"),
        (None, "without any id"),
        (11, long_items[0][1]),
    ]
    return [
        *long_items,
        *short_items,
        long_items[1],
        (12, None),
        (13, ""),
        (14, "?! --"),
        (7, "same id, other text"),
    ]


@pytest.fixture(scope="module")
def texts(items):
    rng, (en_words, de_words, fr_words) = random.Random(1), (
        text.split() for _, text in items[:3]
    )
    overlap_cases = [
        f"-- {generate_text(rng, 20)} {', '.join(en_words[5:17]).upper()}!\n{generate_text(rng, 20)}",
        " ".join(en_words[:9] + ["edit"] + en_words[10:19]),
        " ".join(en_words[:10] + en_words[5:15] + ["gap"] + fr_words + de_words[-10:]),
        " ".join(de_words[-9:]),
        "... what S 2 - 2",
        "what s 2",
        "ZYZZYVA zyzzyvas, zyzzyva_",
        "École 𝄞 STRAßE; école 𝄞 straße",
        "Without any id. Same id: other text",
        "zyzzyva and more " * 20_000,
    ]
    return [
        *overlap_cases,
        *(generate_text(rng, 100) for _ in range(10)),
        overlap_cases[0],
        None,
        "",
        " .\x00\x7f",
        "x" * 200_000,
    ]


@pytest.mark.parametrize(
    "max_set_entries", [1000, 1], ids=["whole set", "every window collides"]
)
def test_spans_item_ids_and_kept_text_match_brute_force(
    spark, items, texts, shard_rows, max_set_entries
):
    if max_set_entries == 1:
        shard_rows(10)
    result_df = remove_benchmark_spans(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA), 10, max_set_entries
    )
    assert [to_result_tuple(row) for row in sorted(result_df.collect())] == [
        brute_force_decontaminate(text, items, 10) for text in texts
    ]


def test_preserves_null_ids_duplicate_ids_and_conflicting_columns(spark, items):
    rows = [(1, "a zyzzyva", None, None, None)] * 2 + [
        (None, items[0][1], "en", "web", 0),
        (None,) * 5,
    ]
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "n_hit", "kept_text"]
    }
    benchmark_df = table(spark, items, ITEMS_SCHEMA).withColumns(
        {name: F.lit(0) for name in CONFLICTING_COLUMNS if name != "item_id"}
    )
    actual = remove_benchmark_spans(
        table(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns),
        benchmark_df,
        window=3,
    ).collect()
    assert Counter((row[:5], to_result_tuple(row)) for row in actual) == Counter(
        (row, brute_force_decontaminate(row[1], items, 3)) for row in rows
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_drops_documents_above_max_hit_share(spark):
    docs_df = documents(spark, ["clean", "leak a b c d", "leak a b c", None])
    filtered_df = drop_contaminated(
        docs_df, table(spark, [(0, "Leak")], ITEMS_SCHEMA), max_hit_share=0.2
    )
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (1,), (3,)]


def test_handles_empty_corpus_or_benchmark(spark, items):
    assert (
        remove_benchmark_spans(
            documents(spark, []), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    (row,) = remove_benchmark_spans(
        documents(spark, ["two words"]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert to_result_tuple(row) == (2, 0, (), (), "two words")


def test_contamination_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    documents(spark, ["a b", "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(9, "a"), (10, "b"), (-1, "A B")], ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, str(tmp_path))
    ) == [
        (0, 2, 2, 3, hashlib.sha256(b"-1,10,9").hexdigest(), True),
        (1, 1, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    ]


def test_candidate_scan_uses_bounded_broadcast_join_without_python_udfs(spark, items):
    ngrams_df = extract_benchmark_ngrams(table(spark, items, ITEMS_SCHEMA), 10)
    assert build_hash_bitset(ngrams_df, 5).count() == 5
    candidates_df = decontamination.find_candidate_windows(
        table(spark, [(0, "a")], "row long, text string"), ngrams_df, 5
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        candidates_df
    ) and not uses_python_udf(candidates_df)
