"""Shared DataFrame helpers for corpus operators: assigning row keys, materializing stages and joining results back."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corate.cluster import fits_broadcast, new_checkpoint_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize(
    df: DataFrame, rows_per_group: int | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` in shared storage and read it back, to avoid recomputation on reuse.

    The upstream shuffle files aren't needed after the write, so Spark is configured to delete them immediately.
    ``rows_per_group`` caps the row group size, and so the rows read at a time, for tables with multi-megabyte rows.
    """
    spark = df.sparkSession
    options = {"compression": "zstd", "parquet.block.size": 16 * 2**20}
    if rows_per_group:
        options["parquet.block.row.count.limit"] = rows_per_group
    path = path or new_checkpoint_path(spark, "corpus")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Keyed:
    """A DataFrame with a unique integer ``key`` column, used to join narrow results back to the wide source rows."""

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, id_column: str = "doc_id") -> "Keyed":
        """Key by ``id_column`` if it holds unique, non-null integers; otherwise add a surrogate key and materialize."""
        key = unique_column_name(df, "row")
        if id_column in df.columns and isinstance(
            df.schema[id_column].dataType, IntegralType
        ):
            n_rows, n_ids = df.agg(F.count("*"), F.count_distinct(id_column)).first()
            if n_rows == n_ids:
                return cls(df.withColumn(key, F.col(id_column).cast("long")), key)
        return cls(
            materialize(df.withColumn(key, F.monotonically_increasing_id())), key
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select the key as ``row``, plus each expression aliased to its keyword name."""
        return self.rows.select(
            F.col(self.key).alias("row"),
            *(value.alias(name) for name, value in columns.items()),
        )

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join the original rows with ``results``, which must be unique on ``row``."""
        results = results.withColumnRenamed("row", self.key)
        result_columns = [name for name in results.columns if name != self.key]
        # Force a sort-merge join: results compress so well that file size is an unreliable estimate of broadcast size.
        return (
            self.rows.drop(*result_columns)
            .join(results.hint("merge"), self.key, how)
            .drop(self.key)
        )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Anti-join with the ``row`` keys in ``excluded``, broadcasting them if small to avoid shuffling the texts."""
        keys = materialize(excluded.select(F.col("row").alias(self.key)))
        keys = keys.hint("broadcast" if fits_broadcast(keys) else "merge")
        return self.rows.join(keys, self.key, "left_anti").drop(self.key)


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
