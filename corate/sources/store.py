"""Updatable Parquet tables. Commits are atomic, apply once per batch, and never delete files.

A commit writes new data folders, then a small manifest listing the folders that make up each table.
Readers use the latest manifest, so partial writes are never visible. An upsert writes only the changed
rows rather than the whole table, and a ``Layout`` lets lookups of those rows skip most other data.

A store supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corate.cluster import PARQUET_CODEC, fits_broadcast, shuffle_cleanup
from corate.operators.parcels import TARGET_PARTITION_COL
from corate.operators.skew import make_key_filter
from corate.sources import files
from corate.sources.layout import MAX_PARTITIONS, Layout, BucketSelection, read_buckets

# Change sets are merged on read. At this count the newest are compacted into one, as are small appended folders.
MAX_CHANGE_SETS = 8
# Compaction extends to an older folder only if its size is at most this multiple of all newer folders combined.
COMPACTION_RATIO = 2
SMALL_FOLDER_BYTES = 128 * 2**20

KeyFilter = Callable[[DataFrame], DataFrame]


def _parse_batch_name(manifest_name: str) -> str:
    return unquote(manifest_name.partition("-")[2].removesuffix(".json"))


def _base_folders(entry: dict) -> list[str]:
    return [entry["base"], *entry.get("appended", [])]


def _target_folder_count(n_bytes: int) -> int:
    return math.ceil(n_bytes / SMALL_FOLDER_BYTES)


def _get_latest_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version (lowest ``_age``) of each key."""
    value_cols = versions_df.drop(*keys, "_age").columns
    return versions_df.groupBy(*keys).agg(
        *(F.min_by(name, "_age").alias(name) for name in value_cols)
    )


class TableStore:
    """A folder of named tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [_parse_batch_name(name) for name in self._history()]

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch in self.batches()

    def has_table(self, table: str) -> bool:
        """Return whether any commit has written the table."""
        return table in self._manifest()["tables"]

    def properties(self) -> dict:
        """Return the settings and statistics recorded by commits."""
        return self._manifest()["properties"]

    def read(
        self, table: str, *, before: str | None = None, after: str | None = None
    ) -> DataFrame:
        """Read the table's current snapshot, or its snapshot immediately ``before`` or ``after`` the named batch."""
        n_commits = None
        if before:
            n_commits = self.batches().index(before)
        elif after:
            n_commits = self.batches().index(after) + 1
        tables = self._manifest(n_commits)["tables"]
        if table not in tables:
            raise LookupError(f"{self.path} has no table {table!r}.")
        return self.assemble(tables[table])

    @contextmanager
    def commit(self, batch: str | None = None) -> Iterator["Commit"]:
        """Stage changes to any tables and publish them atomically if the block exits without error.

        Each ``batch`` name can be used only once, so callers that may be retried should check ``has_batch`` first.
        """
        attempt_id = uuid.uuid4().hex[:12]
        batch = batch or attempt_id
        history = self._history()
        if batch in map(_parse_batch_name, history):
            raise ValueError(f"{self.path} already holds batch {batch!r}.")
        version = f"{len(history):010d}"
        commit = Commit(self, f"{version}-{attempt_id}", self._last_manifest(history))
        yield commit
        if self._history() != history:
            raise RuntimeError(
                f"Another writer changed {self.path}; batch {batch!r} was not applied."
            )
        staging_path = f"{self.path}/{commit.folder}/manifest.json"
        manifest_path = f"{self.path}/manifests/{version}-{quote(batch, safe='')}.json"
        files.publish_text(
            self.spark,
            json.dumps(commit.manifest, indent=1),
            staging_path,
            manifest_path,
        )

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List the data folders not referenced by the last ``keep`` versions, including those from failed attempts.

        The store never deletes data. A retention job can remove these folders when no reader is on an older version.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1.")
        history = self._history()
        entries = [
            entry
            for name in history[-keep:]
            for entry in self._last_manifest([name])["tables"].values()
        ]
        referenced = {
            folder
            for entry in entries
            for folder in [*_base_folders(entry), *entry["changes"]]
        }
        # Folder names start with their version, so the upper bound excludes any in-progress commit.
        commits = [
            name
            for name in files.list_names(self.spark, self.path)
            if "0" <= name < f"{len(history):010d}"
        ]
        folders = [
            f"{name}/{child}"
            for name in commits
            for child in files.list_names(self.spark, f"{self.path}/{name}")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in referenced and "/_SUCCESS" not in folder
        ]

    def assemble(
        self,
        entry: dict,
        key_filter: KeyFilter | None = None,
        buckets: BucketSelection | None = None,
    ) -> DataFrame:
        """Read the table described by a manifest entry, merging its base with the latest change for each key."""
        schema = StructType.fromJson(entry["schema"])
        if "layout" in entry:
            base_df = read_buckets(
                self.spark, f"{self.path}/{entry['base']}", schema, buckets
            )
        else:
            base_df = self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{name}" for name in _base_folders(entry))
            )
        if not entry["changes"]:
            return key_filter(base_df) if key_filter else base_df
        keys = entry["keys"]
        changes_df = self.change_sets(entry, entry["changes"], buckets)
        if key_filter:
            base_versions_df = base_df.withColumns(
                {"_deleted": F.lit(False), "_age": F.lit(len(entry["changes"]))}
            )
            return (
                _get_latest_versions(
                    key_filter(base_versions_df.unionByName(changes_df)), keys
                )
                .filter(~F.col("_deleted"))
                .select(*schema.names)
            )
        # Keys compress so well that file size is not a reliable indicator of whether they can be broadcast.
        changed_keys_df = changes_df.select(*keys)
        unchanged_df = base_df.join(
            changed_keys_df.hint(
                "broadcast" if fits_broadcast(changed_keys_df) else "merge"
            ),
            keys,
            "left_anti",
        )
        if len(entry["changes"]) > 1:
            changes_df = _get_latest_versions(changes_df, keys)
        return unchanged_df.select(*schema.names).union(
            changes_df.filter(~F.col("_deleted")).select(*schema.names)
        )

    def change_sets(
        self,
        entry: dict,
        folders: Sequence[str],
        buckets: BucketSelection | None = None,
    ) -> DataFrame:
        """Read the given change sets, including the ``_deleted`` flag and an ``_age`` column (0 for the newest)."""
        schema = StructType.fromJson(entry["schema"]).add("_deleted", "boolean")
        change_dfs = [
            read_buckets(
                self.spark, f"{self.path}/{folder}", schema, buckets
            ).withColumn("_age", F.lit(age))
            for age, folder in enumerate(reversed(folders))
        ]
        return reduce(DataFrame.unionByName, change_dfs)

    def _history(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/manifests")

    def _manifest(self, n_commits: int | None = None) -> dict:
        return self._last_manifest(self._history()[:n_commits])

    def _last_manifest(self, history: list[str]) -> dict:
        if not history:
            return {"tables": {}, "properties": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/manifests/{history[-1]}")
        )


class Commit:
    """Staged changes that have been written but are not yet visible to readers."""

    def __init__(self, store: TableStore, folder: str, manifest: dict):
        self.store = store
        self.folder = folder
        self.manifest = manifest

    def has_table(self, table: str) -> bool:
        """Return whether this commit or an earlier one has written the table."""
        return table in self.manifest["tables"]

    def read(
        self,
        table: str,
        key_filter: KeyFilter | None = None,
        key_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Read the table, including the changes staged in this commit.

        ``key_filter`` is applied before the base and change sets are merged, so only matching rows are shuffled.
        ``key_dfs`` prunes the scan to the buckets of those keys, so every row needed must match one of them.
        """
        entry = self.manifest["tables"][table]
        buckets = (
            Layout(**entry["layout"]).slots_of(*key_dfs)
            if key_dfs and "layout" in entry
            else None
        )
        return self.store.assemble(entry, key_filter, buckets)

    def find(self, table: str, keys: DataFrame) -> DataFrame:
        """Look up rows matching ``keys``, a checkpointed DataFrame of distinct values of some or all key columns."""
        if set(keys.columns) < set(self.manifest["tables"][table].get("keys", ())):
            return self.read(table, make_key_filter(keys), [keys])
        hinted_keys_df = keys.hint("broadcast" if fits_broadcast(keys) else "merge")
        return self.read(
            table, lambda df: df.join(hinted_keys_df, keys.columns, "left_semi"), [keys]
        )

    def base_rows(self, table: str) -> int:
        """Count the rows in the table's base, ignoring change sets."""
        return self.store.assemble(
            self.manifest["tables"][table] | {"changes": []}
        ).count()

    def record(self, **properties) -> None:
        """Store JSON-serializable properties, such as settings, in the manifest."""
        self.manifest["properties"].update(properties)

    def require(self, **properties) -> None:
        """Record settings that must match across batches. Raise ``ValueError`` if a stored value differs."""
        for name, value in properties.items():
            if self.manifest["properties"].setdefault(name, value) != value:
                raise ValueError(
                    f"{self.store.path} was built with {name} = {self.manifest['properties'][name]}."
                )

    def replace(
        self, table: str, df: DataFrame, layout: Layout | None = None, n_passes: int = 1
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. See ``Layout.write`` for ``n_passes``."""
        folder = f"{self.folder}/{table}"
        written_df = self._write(df, folder, layout, MAX_PARTITIONS, n_passes)
        entry = {"schema": written_df.schema.jsonValue(), "base": folder, "changes": []}
        self.manifest["tables"][table] = entry | (
            {"layout": asdict(layout)} if layout else {}
        )
        return written_df

    def rewrite(
        self, table: str, df: DataFrame, keys: Sequence[str], n_passes: int = 1
    ) -> None:
        """Overwrite a keyed table with ``df``, resizing its layout if it has one."""
        layout = self.manifest["tables"][table].get("layout")
        resized_layout = layout and Layout.sized(
            self.store.spark, layout["columns"], df.count(), layout["row_width"]
        )
        self.replace(table, df, resized_layout, n_passes)
        self.manifest["tables"][table]["keys"] = list(keys)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unkeyed table, creating it if needed, and return the written rows."""
        folder = f"{self.folder}/{table}"
        return self._add_folder(table, folder, self._write(df, folder))

    def append_each(
        self, df: DataFrame, table: Column, columns_by_table: dict[str, Sequence[str]]
    ) -> list[DataFrame]:
        """Append each row to the table named by the ``table`` expression, in a single pass.

        ``columns_by_table`` lists the columns of each target table.
        """
        spark = self.store.spark
        root = self.store.path
        written_dfs = []
        df.withColumn("table", table).write.mode("append").partitionBy("table").parquet(
            f"{root}/{self.folder}"
        )
        for name, columns in columns_by_table.items():
            folder = f"{self.folder}/table={name}"
            files.make_folder(spark, f"{root}/{folder}")
            partition_df = spark.read.schema(df.select(*columns).schema).parquet(
                f"{root}/{folder}"
            )
            written_dfs.append(self._add_folder(name, folder, partition_df))
        return written_dfs

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        delete_if: Column | None = None,
        layout: Layout | None = None,
    ) -> DataFrame:
        """Upsert ``df`` into the table on ``keys`` and return the written rows.

        Keys must be unique and non-null in ``df``. Rows matching ``delete_if`` delete their key. A missing table is
        created, using ``layout`` if given; the layout is then resized as the table grows.
        """
        is_deleted = F.lit(False) if delete_if is None else delete_if
        entry = self.manifest["tables"].get(table)
        if entry is None:
            written_df = self.replace(table, df.filter(~is_deleted), layout)
            self.manifest["tables"][table]["keys"] = list(keys)
            return written_df
        folder = f"{self.folder}/{table}-changes"
        layout = Layout(**entry["layout"]) if "layout" in entry else None
        written_df = self._write(df.withColumn("_deleted", is_deleted), folder, layout)
        # Partition a large change set once, so that later lookups don't have to open all of its files.
        if layout and (n_folders := _target_folder_count(self._size(folder))) > 1:
            folder = f"{folder}-in-parts"
            written_df = self._write(written_df, folder, layout, n_folders)
        entry.update(keys=list(keys), changes=[*entry["changes"], folder])
        if len(entry["changes"]) >= MAX_CHANGE_SETS:
            self._fold_changes(table, entry, layout)
        return written_df.drop("_deleted")

    def _fold_changes(self, table: str, entry: dict, layout: Layout | None) -> None:
        """Compact the newest change sets into one. Rewrite the base only when the changes are comparable in size."""
        sizes = [self._size(folder) for folder in [entry["base"], *entry["changes"]]]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if size <= COMPACTION_RATIO * sum(sizes[i + 1 :])
        )
        start_index = min(next(eligible_indices, len(sizes)), len(sizes) - 2)
        if start_index:
            retained_folders = entry["changes"][: start_index - 1]
            folder = f"{self.folder}/{table}-folded"
            compacted_df = _get_latest_versions(
                self.store.change_sets(
                    entry, entry["changes"][len(retained_folders) :]
                ),
                entry["keys"],
            )
            self._write(
                compacted_df,
                folder,
                layout,
                _target_folder_count(sum(sizes[start_index:])),
            )
            entry["changes"] = [*retained_folders, folder]
        else:
            self.rewrite(table, self.read(table), entry["keys"])

    def _add_folder(self, table: str, folder: str, written_df: DataFrame) -> DataFrame:
        new_entry = {
            "schema": written_df.schema.jsonValue(),
            "base": folder,
            "changes": [],
        }
        entry = self.manifest["tables"].setdefault(table, new_entry)
        folders = [folder] if entry is new_entry else [*_base_folders(entry), folder]
        recent_folders = folders[-MAX_CHANGE_SETS:]
        if len(recent_folders) == MAX_CHANGE_SETS and all(
            self._size(name) < SMALL_FOLDER_BYTES for name in recent_folders
        ):
            folders[-MAX_CHANGE_SETS:] = [f"{self.folder}/{table}-folded"]
            compacted_df = self.store.assemble(
                entry | {"base": recent_folders[0], "appended": recent_folders[1:]}
            )
            self._write(compacted_df.hint("rebalance"), folders[-1])
        entry.update(base=folders[0], appended=folders[1:])
        return written_df

    def _size(self, folder: str) -> int:
        return files.total_bytes(self.store.spark, f"{self.store.path}/{folder}")

    def _write(
        self,
        df: DataFrame,
        folder: str,
        layout: Layout | None = None,
        max_folders: int = 1,
        n_passes: int = 1,
    ) -> DataFrame:
        path = f"{self.store.path}/{folder}"
        with shuffle_cleanup(df.sparkSession):
            if layout:
                layout.write(df, path, max_folders, n_passes)
            else:
                df.write.parquet(path, compression=PARQUET_CODEC)
        return read_buckets(
            self.store.spark, path, df.drop(TARGET_PARTITION_COL).schema, None
        )
