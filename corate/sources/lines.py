"""Readers for raw inputs: delimited lines with no header and no quoting.

Input is either text files or a Parquet landing table with ``line_no`` and ``line`` columns.
Spark's CSV reader is not used because it rejects the extra fields that these formats allow.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import checkpoint_table, default_settings
from corate.functions.text import (
    parse_decimal,
    parse_epoch_seconds,
    parse_integer,
    strip,
)
from corate.operators.ranking import add_running_total
from corate.operators.skew import skew_join
from corate.sources import files
from corate.sources.files import InputError
from corate.sources.sinks import write_table
from corate.sources.tables import LINE_SCHEMA, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """A delimited field, with its parser and the rejection reason (``fault``) to report if parsing fails.

    Without ``parse`` the raw string is kept. An ``optional`` field may be missing or unparseable.
    """

    name: str
    parse: Callable[[Column], Column] | None = None
    fault: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class LineFormat:
    """A raw input format: its table name and text file name in a data folder, its separator and its fields."""

    table: str
    file_name: str
    separator: str
    fields: tuple[Field, ...]
    strip_line: bool = False


SONG_RATINGS = LineFormat(
    table="song_rating_lines",
    file_name="ratings.txt",
    separator="|",
    fields=(
        Field("user_id"),
        Field("item_id"),
        Field("rating", parse_decimal, "bad_rating"),
        Field("rated_at", parse_epoch_seconds, optional=True),
    ),
)
MOVIE_RATINGS = LineFormat(
    table="movie_rating_lines",
    file_name="ratings.dat",
    separator="::",
    fields=(
        Field("user_id", parse_integer, "bad_id"),
        Field("item_id", parse_integer, "bad_id"),
        Field("rating", parse_decimal, "bad_rating"),
        Field("ts", parse_integer, "bad_timestamp"),
    ),
)
PERSONAL_RATINGS = replace(
    MOVIE_RATINGS, table="personal_lines", file_name="personal.dat"
)
CATALOG = LineFormat(
    table="movie_lines",
    file_name="movies.dat",
    separator="::",
    fields=(Field("item_id", parse_integer, "bad_id"), Field("title")),
    strip_line=True,
)
FORMATS = (SONG_RATINGS, MOVIE_RATINGS, PERSONAL_RATINGS, CATALOG)


@dataclass(frozen=True)
class ParsedLines:
    """Input ``lines`` parsed into typed fields. Malformed rows also carry the raw ``line`` and a ``reason``."""

    source: str
    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records, with ``line_no`` and the parsed fields."""
        return self.lines.filter(F.col("reason").isNull()).drop("line", "reason")

    @property
    def malformed(self) -> DataFrame:
        """Malformed records, with ``source``, ``line_no``, the raw ``line`` and ``reason``."""
        malformed_df = self.lines.filter(F.col("reason").isNotNull())
        return malformed_df.select(
            F.lit(self.source).alias("source"), "line_no", "line", "reason"
        )

    def accept(self, strict: bool = False, output_dir: str | None = None) -> DataFrame:
        """Handle malformed lines and return the valid ``records``.

        In ``strict`` mode a malformed line raises ``InputError``. Otherwise the malformed line count is logged and,
        if ``output_dir`` is set, those lines are written to ``quarantine/<source>`` under it.
        """
        if strict:
            first_error = self.malformed.orderBy("line_no").first()
            if first_error:
                raise InputError(
                    f"{self.source}, line {first_error.line_no}: {first_error.reason}: {first_error.line!r:.200}"
                )
        elif output_dir:
            path = f"{output_dir}/quarantine/{self.source}"
            log_skipped(
                f"{self.source} (see {path})", write_table(self.malformed, path).count()
            )
        else:
            log_skipped(self.source, self.malformed.count())
        return self.records


def log_skipped(source: str, n_lines: int) -> None:
    """Log the number of malformed lines, as a warning if there are any."""
    log.log(
        logging.WARNING if n_lines else logging.INFO,
        "%s: skipped %d malformed lines",
        source,
        n_lines,
    )


def parse_lines(lines_df: DataFrame, layout: LineFormat) -> ParsedLines:
    """Parse the ``line`` column of a batch or streaming DataFrame into typed fields.

    Other columns are preserved, and extra trailing fields are ignored.
    """
    line = strip(F.col("line")) if layout.strip_line else F.col("line")
    raw_fields = F.split(line, re.escape(layout.separator), len(layout.fields) + 1)
    parsed_fields = [
        (field.parse(F.get("texts", i)) if field.parse else F.get("texts", i)).alias(
            field.name
        )
        for i, field in enumerate(layout.fields)
    ]
    n_required = sum(not field.optional for field in layout.fields)
    reason = F.when(strip(F.col("line")) == "", "blank").when(
        F.size("texts") < n_required, "too_few_fields"
    )
    for field in layout.fields:
        if field.fault:
            reason = reason.when(F.col(field.name).isNull(), field.fault)

    # Each generator yields exactly one row. It blocks predicate pushdown, which would repeat the parsing in filters.
    split_df = lines_df.select("*", F.explode(F.array(raw_fields)).alias("texts"))
    typed_df = split_df.select("*", F.inline(F.array(F.struct(*parsed_fields))))
    validated_df = typed_df.withColumn("reason", reason).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    return ParsedLines(layout.table, validated_df.drop("texts"))


def read_lines(spark: SparkSession, location: str, layout: LineFormat) -> ParsedLines:
    """Parse an input once with ``scan_lines`` and checkpoint the result to the shared folder for reuse."""
    with scan_lines(spark, location, layout) as parsed:
        return replace(parsed, lines=checkpoint_table(parsed.lines))


@contextmanager
def scan_lines(
    spark: SparkSession, location: str, layout: LineFormat
) -> Iterator[ParsedLines]:
    """Parse a raw input lazily, without materializing it. The result must be consumed inside the ``with`` block.

    ``location`` is either the input itself (a file, a folder of text files or a glob such as ``export/part-*``) or a
    data folder containing it under the format's table or file name. Text lines are numbered from 1 across all files,
    in file name order.
    """
    path = _resolve_input_path(spark, location, layout)
    if path.endswith(".parquet"):
        yield parse_lines(spark.read.schema(LINE_SCHEMA).parquet(path), layout)
    else:
        with numbered_lines(spark.read.text(path), numbered_by=F.lit("")) as lines_df:
            yield parse_lines(lines_df.drop("file_name"), layout)


def _resolve_input_path(spark: SparkSession, location: str, layout: LineFormat) -> str:
    if files.matches_files(spark, location):
        return location
    for path in (table_path(location, layout.table), f"{location}/{layout.file_name}"):
        if files.exists(spark, path):
            return path
    # A folder that contains other inputs is treated as a data folder with this input missing.
    names = [
        name
        for name in files.list_names(spark, location)
        if not name.startswith(("_", "."))
    ]
    known_file_names = {line_format.file_name for line_format in FORMATS}
    if not names or any(
        name in known_file_names or name.endswith(".parquet") for name in names
    ):
        expected = f"{layout.table}.parquet or {layout.file_name}"
        raise InputError(
            f"{location} is no file or folder of text files and has no {expected}."
        )
    return location


@contextmanager
def numbered_lines(text: DataFrame, numbered_by: Column) -> Iterator[DataFrame]:
    """Number the lines of a text scan, starting at 1 for each value of ``numbered_by``.

    Yields a DataFrame of ``file_name`` (the ``numbered_by`` value), ``line_no`` and ``line``.

    A first pass counts the lines in each file split. Lines are then numbered within their split and offset by the
    preceding splits' counts, so they are never sorted or materialized. Inside the ``with`` block, splits are pinned
    regardless of cluster size so that every pass sees the same ones. A pass that sees different splits raises an error.
    """
    spark = text.sparkSession
    split_keys = ["file_name", "file", "start"]
    row_id = F.col("place")
    lines_df = text.select(
        numbered_by.alias("file_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        split_sizes_df = checkpoint_table(
            lines_df.groupBy(*split_keys).agg(
                F.count("*").alias("size"), F.max(row_id).alias("last")
            )
        )
        end_offsets_df = checkpoint_table(
            add_running_total(
                split_sizes_df, ["file_name"], ["file", "start"], F.col("size")
            )
        )
        offset_from_end = F.col("last") - row_id
        line_no = F.when(
            offset_from_end.between(0, F.col("size") - 1),
            F.col("position") - offset_from_end,
        )
        checked_line_no = line_no.otherwise(
            F.raise_error(
                "The text files or their splits changed while they were read."
            )
        )
        yield skew_join(lines_df, end_offsets_df, split_keys, "left").select(
            "file_name", checked_line_no.alias("line_no"), "line"
        )


def get_latest_titles(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate catalog records by ``item_id``, keeping the ``title`` with the highest line number."""
    return catalog_df.groupBy("item_id").agg(
        F.max_by("title", "line_no").alias("title")
    )


def read_catalog(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Read a catalog file and return one ``title`` per ``item_id``."""
    return get_latest_titles(
        read_lines(spark, location, CATALOG).accept(strict, output_dir)
    )


def read_personal(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the positive ratings from a personal file (0 means "not seen"). Raise ``InputError`` if there are none."""
    ratings_df = read_lines(spark, location, PERSONAL_RATINGS).accept(
        strict, output_dir
    )
    positive_df = ratings_df.filter(F.col("rating") > 0).drop("ts")
    if positive_df.isEmpty():
        raise InputError(f"The personal input at {location} has no rating above 0.")
    return positive_df
