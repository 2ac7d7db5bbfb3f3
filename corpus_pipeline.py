"""Convert raw documents to shuffled training tokens in five sequential stages.

Each stage takes the Spark session, the previous stage's full output and the data directory. All but the last preserve
their input columns, including extra columns of any name. Empty input yields empty output, nulls pass through unless
a stage documents otherwise, texts are never truncated, and rows with null or duplicate IDs are separate documents.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.cluster import new_checkpoint_path
from corate.llm.frames import materialize, text_or_empty
from corate.llm.language_id import TextModel, filter_known_languages
from corate.llm.mixing import mix_sources, with_shuffle_key
from corate.llm.near_dedup import drop_near_duplicates
from corate.llm.suffix_dedup import remove_repeated_bytes
from corate.llm.tables import read_corpus_table
from corate.llm.tokenization import decode_documents, encode_documents, load_tokenizer
from corate.session import get_job_session
from corate.sources.files import scratch_folder
from corate.sources.sinks import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``sf_dir``."""
    return filter_known_languages(
        docs, TextModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. All blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and drop documents that become blank as a result.

    The first occurrence by ``doc_id`` is kept, so near-duplicates missed by the previous stage are not all removed.
    ``n_chars`` is recomputed for edited texts. All other documents, including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_bytes(
        _with_original_row(docs), length=200, keep_first=True
    )
    is_unchanged = F.col("n_removed") == 0
    return _restore_original_columns(
        deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S")),
        text=F.when(~is_unchanged | F.col("text").isNotNull(), F.col("kept_text")),
        n_chars=F.when(is_unchanged, F.col("original.n_chars")).otherwise(
            F.length("kept_text")
        ),
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size.

    Upsampled rows keep their ``doc_id``, and null is treated as a separate source.
    """
    return _restore_original_columns(
        mix_sources(_with_original_row(docs), temperature=2.0), text=F.col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag lossless decoding in ``round_trips``.

    Sorting by ``order_key`` restores the mixing stage's seeded order regardless of file read order. These four columns
    overwrite input columns of the same name. Null and empty texts produce no tokens.
    """
    tokenizer = load_tokenizer()
    decoded_df = decode_documents(
        encode_documents(with_shuffle_key(_with_original_row(docs)), tokenizer),
        tokenizer,
    )
    outputs = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.col("n_tokens"),
        "order_key": F.col("shuffle_key"),
    }
    return _restore_original_columns(
        decoded_df, **outputs, round_trips=F.col("decoded_text") == text_or_empty()
    ).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to shared storage as Parquet."""
    return STAGES[-1][1](spark, _run_stages(spark, sf_dir, len(STAGES) - 1), sf_dir)


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Materialize the first ``n_stages`` stages, deleting each one's input and scratch tables after it is written."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[n_stages - 1]
    path = new_checkpoint_path(spark, name)
    with scratch_folder(spark, "work"):
        return materialize(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir), path=path
        )


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and pack the original row into a struct to avoid name collisions.

    The struct's ``text`` field is blanked to avoid storing the text twice.
    """
    return docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("original"),
    )


def _restore_original_columns(df: DataFrame, **changes: Column) -> DataFrame:
    """Unpack the original columns, with ``changes`` replacing those of the same name and appending any new ones."""
    original = {
        name: F.col("original")[name] for name in df.schema["original"].dataType.names
    }
    columns = {
        name.lower(): value.alias(name) for name, value in (original | changes).items()
    }
    return df.select(*columns.values())


def main() -> None:
    """Run the pipeline from the command line and write its result."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where to write the tokenised documents, as Parquet"
    )
    args = parser.parse_args()
    with get_job_session() as spark:
        write_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
