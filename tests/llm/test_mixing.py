import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corate.llm.mixing import mix_sources
from tests.llm.corpora import DOCUMENTS_SCHEMA, uses_python_udf, table

SIZES = {"web": 3000, "books": 500, None: 100, "": 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return table(
        spark,
        [(n, f"{n:09}", "en", source, 9) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_at_low_and_high_rates(docs):
    weights = {"web": 1, "books": 2, "": 3, "absent": 50}
    mixed_df = mix_sources(docs, weights, epochs=2.0, seed=7)
    hashed_rows = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id", "text").alias("draw")
    ).collect()
    expected = []
    for doc_id, source, hash_value in hashed_rows:
        rate = 2.0 * len(hashed_rows) * weights.get(source, 0) / 6 / SIZES[source]
        expected += [
            (doc_id, copy_no)
            for copy_no in range(poisson_quantile(rate, hash_value % 2**64 / 2**64))
        ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed_df.collect()) == sorted(
        expected
    )
    assert not uses_python_udf(mixed_df)


def test_default_proportions_follow_sqrt_of_size_in_full_output_and_prefix(docs):
    sources = [row.source for row in mix_sources(docs, epochs=4.0).collect()]
    assert len(sources) == pytest.approx(4 * sum(SIZES.values()), rel=0.03)
    for sample in sources, sources[:3000]:
        for source, count in Counter(sample).items():
            expected_fraction = math.sqrt(SIZES[source]) / sum(
                map(math.sqrt, SIZES.values())
            )
            assert count / len(sample) == pytest.approx(expected_fraction, abs=0.03)


def test_row_order_depends_on_seed_but_not_partitioning(docs):
    baseline = mix_sources(docs).collect()
    assert baseline == mix_sources(docs.repartition(7)).collect()
    assert baseline != mix_sources(docs, seed=1).collect()


def test_source_proportions_are_measured_in_characters(spark):
    rows = [(n, "x" * 99_999, "en", "long", None) for n in range(5)]
    rows += [(n, "y" * 9_999, "en", "short", 0) for n in range(50)]
    counts = dict(
        mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), epochs=40.0)
        .groupBy("source")
        .count()
        .collect()
    )
    assert counts == pytest.approx({"long": 200, "short": 2000}, rel=0.2)


def test_empty_or_zero_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {}).isEmpty() and mix_sources(docs, {"web": 0}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
