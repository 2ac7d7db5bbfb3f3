"""Encode documents as token ids and decode them back. Both are narrow transformations, with no shuffle."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import flat_values, apply_text_udf
from corate.llm.bpe import ByteBpe
from corate.llm.frames import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 4 * 2**20


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Load a tokenizer file, by default from the ``TOKENIZER_DIR`` directory. Only the driver needs the file."""
    return ByteBpe.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding ``token_ids`` and the token count ``n_tokens``.

    Null and empty texts have no tokens, invalid UTF-8 is replaced by U+FFFD, and encoding is deterministic. Added
    tokens are recognised where they appear literally in the text, but are never inserted automatically.
    """
    ids = apply_text_udf(
        tokenizer.encode,
        "array<int>",
        F.make_valid_utf8(text_or_empty()),
        limit=_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, including added tokens, into a ``decoded_text`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced by U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return docs.withColumn("decoded_text", F.arrow_udf(decode, "string")("token_ids"))


def ids_sha256(token_ids: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of a list of token ids encoded as little-endian 32-bit integers."""

    def digest(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat_values(id_lists)
        return pa.array(
            [
                hashlib.sha256(row_tokens).hexdigest()
                for row_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
        )

    return F.arrow_udf(digest, "string")(token_ids)
