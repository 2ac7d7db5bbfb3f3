"""Queries that run the corpus operators with standard settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.decontamination import remove_benchmark_spans
from corate.llm.fingerprints import fingerprint_documents, find_near_fingerprints
from corate.llm.frames import materialize
from corate.llm.hamming import as_hex, hamming_similarity
from corate.llm.hard_negatives import mine_hard_negatives
from corate.llm.joins import salted_join
from corate.llm.language_id import (
    TextModel,
    identify_languages,
    identify_page_languages,
)
from corate.llm.lexical_search import Bm25Params, search_documents
from corate.llm.lm_scoring import score_documents
from corate.llm.mixing import mix_sources
from corate.llm.near_dedup import near_duplicate_groups
from corate.llm.substring_dedup import remove_repeated_words
from corate.llm.suffix_dedup import remove_repeated_bytes
from corate.llm.tables import read_corpus_table
from corate.llm.tokenization import (
    decode_documents,
    encode_documents,
    ids_sha256,
    load_tokenizer,
)
from corate.llm.vector_search import quantize, top_inner_products


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using a text model trained on the labelled documents.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup, and their source is used as the host.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    model = TextModel.fit(documents)
    output_cols = ["language", "language_confidence", "has_letters"]
    page_langs = identify_page_languages(
        read_corpus_table(spark, data_dir, "pages"), model
    ).select("page_id", *output_cols)
    doc_langs = identify_languages(documents, model, address=F.col("source")).select(
        "doc_id", *output_cols
    )
    return doc_langs.unionByName(page_langs, allowMissingColumns=True).select(
        "doc_id", "page_id", *output_cols
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=200
    )
    n_spans = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_path)
    decoded = decode_documents(
        encode_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer),
        tokenizer,
    )
    digests = [
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), temperature=2.0)


def compute_edit_similarity(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute each text's fingerprint similarity to its edited version and to the text the edit took content from.

    ``texts`` has ``row`` and ``text``. ``edits`` has each ``row``'s edited ``text``, the ``next_row`` it took content
    from, and any passthrough columns. ``n_near_fingerprints`` counts the other distinct fingerprints in ``texts``
    within Hamming distance 3.
    """
    passthrough_cols = edits.drop("row", "next_row", "text").columns
    original_fingerprint = F.col("fingerprint")
    originals = materialize(fingerprint_documents(texts, ["row"]))
    hashed_edits = edits.withColumn("edited_sha256", F.sha2("text", 256))
    edited = fingerprint_documents(
        hashed_edits, ["row", "next_row", *passthrough_cols, "edited_sha256"]
    )
    near_counts = (
        find_near_fingerprints(originals, radius=3)
        .groupBy("fingerprint")
        .agg(F.sum(F.size("near")).alias("n_near"))
    )
    with_near_counts = salted_join(
        originals, materialize(near_counts), ["fingerprint"], ["row"], "left"
    )
    return (
        materialize(edited.withColumnRenamed("fingerprint", "edited"))
        .join(originals.toDF("next_row", "next"), "next_row")
        .join(with_near_counts, "row")
        .select(
            *passthrough_cols,
            "edited_sha256",
            as_hex(original_fingerprint).alias("fingerprint"),
            as_hex("edited").alias("edited_fingerprint"),
            hamming_similarity(original_fingerprint, F.col("edited")).alias(
                "near_edited"
            ),
            hamming_similarity(original_fingerprint, F.col("next")).alias("near_next"),
            F.coalesce("n_near", F.lit(0)).alias("n_near_fingerprints"),
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-word sequences, and hash the remaining words."""
    deduped = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by quantized inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus and a unigram baseline."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)
    )
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~is_held_out
    )
    score_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", is_held_out.alias("held_out"), *score_cols)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest id in its component at Hamming radius 3."""
    grouped = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return grouped.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return remove_benchmark_spans(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training_triples`` on the embeddings table."""
    return training_triples(read_corpus_table(spark, data_dir, "embeddings"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine 5 positives per anchor (id divisible by 100), each with up to 10 negatives at 30% to 90% of its score."""
    vectors = quantize(embeddings, scale=256, keep=["label"])
    anchors = vectors.filter(F.col("vec_id") % 100 == 0)
    return mine_hard_negatives(
        anchors, vectors, n_positives=5, n_negatives=10, percent=(30, 90)
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(documents, benchmark, k=50, bm25=Bm25Params(k1=200, b=50))
