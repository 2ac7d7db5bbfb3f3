"""Ingestion jobs that parse raw text into typed tables.

``source`` is a data directory or a direct input path: a file, a directory of text files or a glob. Malformed lines are
written to ``quarantine/`` in the output directory. If ``strict`` is set, the first one raises an error instead.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import new_checkpoint_path
from corate.operators.ratings import RATING_COLS
from corate.sources import lines
from corate.sources.deliveries import Delivery, Load, file_name
from corate.sources.files import InputError
from corate.sources.sinks import write_table
from corate.sources.store import Commit, TableStore


def ingest_song_ratings(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load ``user|item|rating`` lines into the ``ratings`` table.

    IDs are strings and are preserved verbatim. Returns ``line_no``, ``user_id``, ``item_id`` and ``rating``.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "song-ratings")
    with lines.scan_lines(spark, source, lines.SONG_RATINGS) as parsed:
        return write_table(
            parsed.accept(strict, output_dir).drop("rated_at"), f"{output_dir}/ratings"
        )


def ingest_rating_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load new ``user|item|rating`` text files from a directory, each exactly once.

    Files are tracked by name, so they must be complete on arrival. Empty files and names starting with ``_`` or
    ``.`` are skipped. The store at ``output_dir`` holds the ``ratings``, ``quarantine`` and ``ledger`` tables; the
    ledger records each file's ``n_good`` and ``n_malformed`` line counts. All three are committed atomically, in
    batches of up to ``spark.corate.filesPerBatch`` files. Rerunning an interrupted load resumes it under the same
    load number. Returns all ratings loaded so far with ``file_name``, ``file_line`` and a 1-based ``load_no``.
    """
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "rating-folder"))
    ledger = store.read("ledger") if store.has_table("ledger") else None
    delivery = Delivery.at(spark, folder, ledger)
    if delivery.n_files or ledger is None:
        load_no = store.properties().get("n_finished_loads", len(store.batches())) + 1
        for load in delivery.loads():
            with store.commit() as commit:
                _load_files(commit, load, load_no, strict)
                commit.record(n_finished_loads=load_no if load.is_last else load_no - 1)
    return store.read("ratings")


def _load_files(commit: Commit, load: Load, load_no: int, strict: bool) -> None:
    spark = load.spark
    load_no_col = F.lit(load_no).cast("long")
    lineage_cols = ["file_name", "file_line", "load_no"]
    tables = {
        "ratings": [*lineage_cols, *RATING_COLS],
        "quarantine": [*lineage_cols, "line", "reason"],
    }
    with lines.numbered_lines(
        load.scan(spark.read.format("text")), file_name(spark, load.path)
    ) as raw_lines:
        parsed = lines.parse_lines(
            raw_lines.withColumnRenamed("line_no", "file_line"), lines.SONG_RATINGS
        ).lines
        table = F.when(F.col("reason").isNull(), "ratings").otherwise("quarantine")
        valid, malformed = commit.append_each(
            parsed.drop("rated_at").withColumn("load_no", load_no_col), table, tables
        )
    if strict and (bad_row := malformed.orderBy("file_name", "file_line").first()):
        raise InputError(
            f"{bad_row.file_name}, line {bad_row.file_line}: {bad_row.reason}: {bad_row.line!r:.200}"
        )

    count_exprs = F.count("rating").alias("n_good"), F.count("reason").alias(
        "n_malformed"
    )
    counts = (
        valid.unionByName(malformed, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*count_exprs)
    )
    commit.append(
        "ledger",
        load.ledger()
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("load_no", load_no_col),
    )
    lines.log_skipped(load.path, malformed.count())


def ingest_movie_ratings(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load ``user::item::rating::ts`` lines into the ``ratings`` table.

    IDs and timestamps are 64-bit integers. Returns ``line_no``, ``user_id``, ``item_id``, ``rating`` and ``ts``.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "movie-ratings")
    with lines.scan_lines(spark, source, lines.MOVIE_RATINGS) as parsed:
        return write_table(parsed.accept(strict, output_dir), f"{output_dir}/ratings")


def ingest_catalog(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load ``item::title`` lines into the ``catalog`` table, keeping the last title for each item."""
    output_dir = output_dir or new_checkpoint_path(spark, "catalog")
    return write_table(
        lines.read_catalog(spark, source, strict, output_dir), f"{output_dir}/catalog"
    )


def ingest_personal_ratings(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the positive ratings from a personal ratings file into the ``personal_ratings`` table.

    Raises ``InputError`` if the file is missing or has no positive ratings. Returns ``line_no``, ``user_id``,
    ``item_id`` and ``rating``.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "personal-ratings")
    return write_table(
        lines.read_personal(spark, source, strict, output_dir),
        f"{output_dir}/personal_ratings",
    )


def malformed_line_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all four raw inputs before a run and report every line that would be rejected.

    The raw lines are written to ``malformed_lines``. Returns ``source``, ``line_no`` and ``reason``, which is
    the first match among blank, too_few_fields, bad_id, bad_rating and bad_timestamp.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "malformed-lines")
    with ExitStack() as stack:
        inputs = [
            stack.enter_context(lines.scan_lines(spark, data_dir, line_format))
            for line_format in lines.FORMATS
        ]
        malformed = reduce(DataFrame.union, (parsed.malformed for parsed in inputs))
        return write_table(malformed, f"{output_dir}/malformed_lines").drop("line")
