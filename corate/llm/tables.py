"""Read the corpus tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from corate.sources.tables import table_path

# Spark's default batch sizes assume narrow rows. With one document per row, batches would use hundreds of MB per task.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_wide_row_settings(spark: SparkSession) -> None:
    """Apply ``WIDE_ROW_SETTINGS`` to the session without overriding values that are already set."""
    for name, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for wide rows and read ``documents``, ``pages``, ``benchmark`` or ``embeddings``."""
    apply_wide_row_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))
