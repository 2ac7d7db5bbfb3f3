import pytest
from pyspark.sql import functions as F

from corate.cluster import create_local_df
from corate.sources import store as store_module
from corate.sources.sinks import fingerprint
from corate.sources.store import TableStore
from tests.support import SimulatedInterruption, collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, value long")


@pytest.fixture
def store(spark, tmp_path, table):
    store = TableStore(spark, str(tmp_path))
    with store.commit("first/1") as commit:
        commit.replace("numbers", table(("a", 1), ("b", 2)))
    return store


def test_upsert_keeps_latest_value_before_and_after_compaction(
    store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    expected = {"a": 1, "b": 2}
    for change in [
        {"a": None, "c": 3},
        {"a": 4, "c": 5},
        {"b": None},
        {"b": 6, "x": None},
    ]:
        with store.commit() as commit:
            commit.upsert(
                "numbers",
                table(*change.items()),
                ["key"],
                delete_if=F.col("value").isNull(),
            )
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert collect_sorted_rows(store.read("numbers")) == sorted(expected.items())


def test_earlier_versions_stay_readable(store, table):
    with store.commit("second") as commit:
        commit.replace("numbers", table(("z", 0)))
    assert store.batches() == ["first/1", "second"]
    assert collect_sorted_rows(store.read("numbers", before="second")) == [
        ("a", 1),
        ("b", 2),
    ]
    assert collect_sorted_rows(store.read("numbers", after="second")) == [("z", 0)]


def test_interrupted_commit_leaves_store_unchanged(store, table):
    with pytest.raises(SimulatedInterruption), store.commit("second") as commit:
        commit.upsert("numbers", table(("a", 9)), ["key"])
        commit.replace("others", table(("z", 0)))
        commit.record(note="lost")
        raise SimulatedInterruption
    assert collect_sorted_rows(store.read("numbers")) == [("a", 1), ("b", 2)]
    assert (
        not store.has_table("others")
        and not store.has_batch("second")
        and not store.properties()
    )


def test_superseded_folders_exclude_retained_versions(store, table):
    for _ in range(2):
        with store.commit() as commit:
            commit.replace("numbers", table(("z", 0)))
            commit.append("log", table(("entry", 1)))
    assert collect_sorted_rows(store.read("log")) == [("entry", 1)] * 2
    with store.commit() as commit:
        commit.replace("numbers", table(("under way", 0)))
        superseded = [
            folder.removeprefix(f"{store.path}/")
            for folder in store.superseded_folders()
        ]
        assert [(int(folder[:10]), folder.split("/")[1]) for folder in superseded] == [
            (0, "numbers"),
            (1, "numbers"),
        ]
        assert len(store.superseded_folders(keep=2)) == 1


def test_rejects_duplicate_batch_name(store):
    with pytest.raises(ValueError, match="already holds"), store.commit("first/1"):
        pass


def test_commit_fails_on_concurrent_write(store, table):
    with pytest.raises(RuntimeError, match="Another writer"), store.commit("slow"):
        with store.commit("fast") as commit:
            commit.replace("numbers", table(("z", 0)))
    assert collect_sorted_rows(store.read("numbers")) == [("z", 0)]


def test_required_settings_cannot_change(store):
    with store.commit() as commit:
        commit.require(cap=500)
    with pytest.raises(ValueError, match="cap = 500"), store.commit() as commit:
        commit.require(cap=20)


def test_fingerprint_ignores_row_order_but_not_duplicates(table):
    assert fingerprint(table(("a", 1), ("b", 2))) == fingerprint(
        table(("b", 2), ("a", 1))
    )
    assert fingerprint(table(("a", 1), ("a", 1), ("b", 2))) != fingerprint(
        table(("a", 1), ("b", 2), ("b", 2))
    )


def test_compacts_small_change_sets_without_rewriting_base_table(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    store = TableStore(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace(
            "numbers", spark.range(5000).selectExpr("string(id) AS key", "id AS value")
        )
    for change in [("1", None), ("2", -2), ("3", -3), ("2", None), ("new", -9)]:
        with store.commit() as commit:
            commit.upsert(
                "numbers", table(change), ["key"], delete_if=F.col("value").isNull()
            )
        assert len(commit.manifest["tables"]["numbers"]["changes"]) < 3
    assert collect_sorted_rows(store.read("numbers").filter("value < 5")) == [
        ("0", 0),
        ("3", -3),
        ("4", 4),
        ("new", -9),
    ]
    assert len(list(tmp_path.glob("*/numbers"))) == 1


def test_compacts_small_appends(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    for i in range(6):
        with store.commit() as commit:
            commit.append("log", table(("entry", i)))
    assert collect_sorted_rows(store.read("log")) == [("entry", i) for i in range(6)]
    assert len(store.read("log").inputFiles()) == 2
