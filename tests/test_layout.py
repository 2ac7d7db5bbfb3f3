"""Tests for lookup correctness and data skipping in stored tables partitioned by key."""

import pytest
from pyspark.sql import functions as F

from corate.cluster import create_local_df
from corate.sources import store as store_module
from corate.sources.layout import MAX_PARTITIONS, PART, Layout, read_buckets
from corate.sources.store import TableStore
from tests.support import collect_sorted_rows, count_scanned_rows

KEYS, N_ROWS = ["a", "b"], 30_000


@pytest.fixture
def pairs(spark, shard_rows):
    """Return skewed pairs where one id has a third of the rows, and set the shard size to 1,000 rows."""
    shard_rows(1000)
    return spark.range(N_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS a", "id AS b", "id AS value"
    )


def test_key_lookup_prunes_files_and_row_groups(spark, tmp_path, pairs):
    layout = Layout.sized(spark, KEYS, N_ROWS)
    layout.write(pairs, f"{tmp_path}/pairs")
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/pairs").groupBy(PART).count()
        )
    ]
    assert len(partition_sizes) == 30

    lookup_keys_df = create_local_df(
        spark, [(1, 1), (5, 1999), (7, 8)], "a int, b long"
    )
    result_df = read_buckets(
        spark, f"{tmp_path}/pairs", pairs.schema, layout.slots_of(lookup_keys_df)
    )
    assert (
        len(result_df.inputFiles()) <= 3
        and count_scanned_rows(result_df) < N_ROWS / 100
    )
    assert {(1, 1, 1), (5, 1999, 1999)} <= set(collect_sorted_rows(result_df))

    partial_key_dfs = [create_local_df(spark, [(5,)], f"{name} long") for name in KEYS]
    result_df = read_buckets(
        spark, f"{tmp_path}/pairs", pairs.schema, layout.slots_of(*partial_key_dfs)
    )
    assert count_scanned_rows(result_df) < N_ROWS / 5
    assert collect_sorted_rows(result_df.filter("5 IN (a, b)")) == collect_sorted_rows(
        pairs.filter("5 IN (a, b)")
    )
    assert layout.slots_of(pairs) is None


def test_partial_key_lookup_uses_one_filter_value_per_id_and_column(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("corate.sources.layout.MAX_WANTED_HASHES", 6)
    layout = Layout.sized(spark, KEYS, N_ROWS)
    layout.write(pairs, f"{tmp_path}/pairs")
    slots = layout.slots_of(
        *(create_local_df(spark, [(5,), (7,), (11,)], f"{name} long") for name in KEYS)
    )
    assert [len(values) for values in slots.hashes.values()] == [
        3,
        3,
    ] and layout.stripes > 80

    result_df = read_buckets(spark, f"{tmp_path}/pairs", pairs.schema, slots)
    predicate = "a IN (5, 7, 11) OR b IN (5, 7, 11)"
    assert count_scanned_rows(result_df) < N_ROWS / 2
    assert collect_sorted_rows(result_df.filter(predicate)) == collect_sorted_rows(
        pairs.filter(predicate)
    )
    assert layout.slots_of(spark.range(9).toDF("a")) is None


def test_lookup_of_100_ids_avoids_full_scan_of_largest_layout(spark):
    layout = Layout.sized(spark, KEYS, 10**12)
    ids_df = spark.range(100)
    assert (
        sum(
            map(
                len, layout.slots_of(ids_df.toDF("a"), ids_df.toDF("b")).hashes.values()
            )
        )
        <= 200
    )
    assert len(layout.slots_of(ids_df.toDF("a")).parts) <= MAX_PARTITIONS / 20


@pytest.mark.parametrize("n_batches", [1, 2], ids=["as written", "folded"])
def test_lookup_prunes_partitions_of_large_change_set(
    spark, tmp_path, pairs, monkeypatch, opened, n_batches
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(store_module, "SMALL_FOLDER_BYTES", 20_000)
    store = TableStore(spark, str(tmp_path))
    value = F.col("value")
    change_dfs = [
        pairs.filter(value % 10 == digit).withColumn("value", -value)
        for digit in range(n_batches)
    ]
    for batch_df in [pairs, *change_dfs]:
        with store.commit() as commit:
            commit.upsert(
                "pairs", batch_df, KEYS, value == -20, Layout.sized(spark, KEYS, N_ROWS)
            )
    (change_dir,) = commit.manifest["tables"]["pairs"]["changes"]
    change_files = set((tmp_path / change_dir).glob(f"{PART}=*/*.parquet"))
    assert (
        3 <= len(change_files) < 30
    ), "its folders are as many as its size calls for, not as the table's"

    opened.clear()
    assert collect_sorted_rows(
        commit.find("pairs", create_local_df(spark, [(10, 10)], "a long, b long"))
    ) == [(10, 10, -10)]
    assert len([path for path in opened if path in change_files]) == 1
    subset_df = pairs.filter(value < 300)
    expected = [
        (a, b, -b if b % 10 < n_batches else b)
        for a, b, _ in collect_sorted_rows(subset_df)
        if b != 20
    ]
    assert (
        collect_sorted_rows(commit.find("pairs", subset_df.select(*KEYS))) == expected
    )


def test_lookups_reflect_upserts_and_partition_count_grows_with_table(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    store = TableStore(spark, str(tmp_path))
    value = F.col("value")
    lookup_keys_df = create_local_df(
        spark, [(1, 1), (2, 2), (4, 4), (5, 1999)], "a long, b long"
    )
    steps = [
        (pairs.filter(value < 10), [1, 2, 4]),
        (
            pairs.filter(value.isin(1, 2)).withColumn(
                "value", F.when(value == 2, -2).cast("long")
            ),
            [-2, 4],
        ),
        (pairs.filter(value >= 10), [-2, 4, 1999]),
        (pairs.filter(value == 1), [-2, 1, 4, 1999]),
    ]
    for batch_df, expected in steps:
        with store.commit() as commit:
            commit.upsert(
                "pairs", batch_df, KEYS, value.isNull(), Layout.sized(spark, KEYS, 10)
            )
            assert [
                actual
                for (actual,) in collect_sorted_rows(
                    commit.find("pairs", lookup_keys_df), "value"
                )
            ] == expected
    assert [
        len(list(base_dir.glob(f"{PART}=*")))
        for base_dir in sorted(tmp_path.glob("*/pairs"))
    ] == [1, 30]
    assert (
        store.read("pairs").columns == pairs.columns
        and store.read("pairs").count() == N_ROWS
    )
    assert commit.find("pairs", lookup_keys_df.limit(0)).isEmpty()
    assert (
        commit.find("pairs", create_local_df(spark, [(0,)], "a long")).count()
        == pairs.filter("a = 0").count()
    )
