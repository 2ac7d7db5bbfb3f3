"""Write-once file sinks. Outputs are never overwritten; see ``store`` for updatable tables.

Object stores rename a folder by copying its files one by one, which is not atomic, so folders are never renamed. Each
attempt writes to a hidden staging folder, then claims the output by publishing a small file that names that folder.
The claim is the commit point: any run that finds it moves the remaining staged files into place, with ``_SUCCESS``
after all data files. Readers that may see an incomplete output should wait for that marker, as ``is_complete`` does.

Writes are idempotent: an existing output with the same rows is left unchanged, so an interrupted job can be rerun with
the same path. An existing output with different content is an error.
"""

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import PARQUET_CODEC, shuffle_cleanup
from corate.sources import files

_CLAIM_FILE = "_CLAIM"
# Lists the files that an output contained when it was completed.
_MANIFEST_FILE = "_CONTENTS"
_MARKER_FILES = ("_SUCCESS", _MANIFEST_FILE)
_FILES_PER_MOVER, _MAX_MOVERS = 64, 32


def fingerprint(df: DataFrame) -> str:
    """Return a content hash of ``df`` that is independent of row order and file layout."""
    digest = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(repr(tuple(digest)).encode()).hexdigest()[:16]


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    return write_parts([df], path, partition_by)


def write_parts(
    dfs: Sequence[DataFrame], path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``dfs`` to one table like ``write_table``, freeing each one's shuffle files before the next runs."""
    union_df = reduce(DataFrame.unionByName, dfs)

    def write(staging_path: str) -> None:
        for i, df in enumerate(dfs):
            df.write.partitionBy(*partition_by).parquet(
                staging_path, "append" if i else "error", compression=PARQUET_CODEC
            )

    def read() -> DataFrame:
        return (
            union_df.sparkSession.read.schema(union_df.schema)
            .parquet(path)
            .select(*union_df.columns)
        )

    with shuffle_cleanup(union_df.sparkSession):
        _write_idempotent(union_df, path, write, read)
    return read()


def write_report(report_df: DataFrame, path: str) -> None:
    """Write ``user_id`` and ``line`` as tab-separated text, ordered by ``rank`` within each user.

    Each user's lines are contiguous in one file. Partitioning the output by user would create millions of small files.
    """
    sorted_df = report_df.repartition("user_id").sortWithinPartitions("user_id", "rank")
    lines_df = sorted_df.select(
        F.explode(F.split(F.concat_ws("\t", "user_id", "line"), "\n")).alias("value")
    )
    _write_idempotent(
        lines_df,
        path,
        lines_df.write.text,
        lambda: report_df.sparkSession.read.text(path, lineSep="\n"),
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a completed output whose file listing still matches its manifest."""
    manifest_path = f"{path}/{_MANIFEST_FILE}"
    return files.exists(spark, manifest_path) and files.read_text(
        spark, manifest_path
    ) == _build_manifest(spark, path)


def _build_manifest(spark: SparkSession, folder: str) -> str:
    return "".join(
        f"{name}\n"
        for name in files.list_names(spark, folder)
        if not name.startswith(("_", "."))
    )


def _write_idempotent(
    df: DataFrame,
    path: str,
    write: Callable[[str], None],
    read: Callable[[], DataFrame],
) -> None:
    spark, path = df.sparkSession, path.rstrip("/")
    parent = path.rpartition("/")[0] if "/" in path else "."
    claim_path = f"{path}/{_CLAIM_FILE}"
    if not files.list_names(spark, path):
        with files.draft_folder(spark, parent) as staging_name:
            staging_path = f"{parent}/{staging_name}/files"
            write(staging_path)
            files.write_text(
                spark,
                _build_manifest(spark, staging_path),
                f"{staging_path}/{_MANIFEST_FILE}",
            )
            files.write_text(
                spark, staging_name, f"{parent}/{staging_name}/{_CLAIM_FILE}"
            )
            files.publish(spark, f"{parent}/{staging_name}/{_CLAIM_FILE}", claim_path)
            _move_remaining_files(spark, staging_path, path)
        return
    if files.exists(spark, claim_path) and not files.exists(
        spark, f"{path}/{_MANIFEST_FILE}"
    ):
        _move_remaining_files(
            spark, f"{parent}/{files.read_text(spark, claim_path)}/files", path
        )
    if not is_complete(spark, path) or _content_fingerprint(
        read()
    ) != _content_fingerprint(df):
        raise FileExistsError(f"{path} already exists and holds something else.")


def _move_remaining_files(spark: SparkSession, staging_path: str, path: str) -> None:
    """Publish the staged files missing from the output. An interrupted move can leave a file in both locations."""
    remaining = set(files.list_files(spark, staging_path)) - set(
        files.list_files(spark, path)
    )

    def move_file(name: str) -> None:
        files.publish(spark, f"{staging_path}/{name}", f"{path}/{name}")

    with ThreadPoolExecutor(
        min(1 + len(remaining) // _FILES_PER_MOVER, _MAX_MOVERS)
    ) as pool:
        list(pool.map(move_file, sorted(remaining.difference(_MARKER_FILES))))
    for marker in _MARKER_FILES:
        if marker in remaining:
            move_file(marker)


def _content_fingerprint(df: DataFrame) -> str:
    """Fingerprint ``df`` with doubles cast to float, since the low-order bits of a sum can differ between runs."""
    float_cols = {
        name: df[name].cast("float") for name, dtype in df.dtypes if dtype == "double"
    }
    return fingerprint(df.withColumns(float_cols))
