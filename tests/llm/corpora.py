"""Small synthetic test corpora generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "ing", "wh", "er", "ou", "ly", "sh", "ed"],
    "de": ["sch", "ung", "keit", "ü", "ß", "ver", "ei", "pf"],
    "fr": ["eau", "é", "oi", "que", "ç", "aux", "ment", "è"],
}


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def table(spark, rows, schema_ddl: str, n_partitions: int = 3):
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrow_table = pa.table([pa.array(column) for column in columns], names=schema.names)
    return spark.createDataFrame(arrow_table, schema).coalesce(n_partitions)


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return table(
        spark,
        [(i, text, "en", "web", len(text or "")) for i, text in zip(ids, texts)],
        DOCUMENTS_SCHEMA,
    )


def generate_texts_with_duplicates(seed: int) -> list[str | None]:
    """Generate clean texts, exact and near-duplicates, variable-length overlaps, periodic texts and edge cases."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(1, 300), rng.choice(list(SYLLABLES)))
        for _ in range(40)
    ]
    texts += texts[:3]
    for text in texts[3:12]:
        texts.append(
            " ".join("edit" if rng.random() < 0.02 else word for word in text.split())
        )
    passage = words(rng, 90, "de")
    for _ in range(40):
        start = rng.randint(0, 30)
        shared_words = passage[start : start + rng.randint(20, 60)]
        texts.append(
            " ".join(
                words(rng, rng.randint(0, 40))
                + shared_words
                + words(rng, rng.randint(0, 40), "fr")
            )
        )
    repeated = generate_text(rng, 50)
    texts += [
        f"{repeated} between {repeated}",
        repeated.replace(" ", " \t\n"),
        "a" * 700,
        "ab " * 300,
        "x y z\r\n" * 11,
    ]
    return texts + [None, "", " \n ", "\x00" * 201, "𝄞é" * 20, " ".join(passage)]


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate sorted, distinct fingerprints: a large cluster around 0 and small ones around -1 and random centres."""
    rng = random.Random(seed)
    centres = [0] * 40 + [-1] + [rng.getrandbits(64) for _ in range(60)]
    bit_flips = (
        (centre, rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres
        for _ in range(5)
    )
    return sorted(
        {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for centre, bits in bit_flips
        }
    )


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ["Python", "Pandas", "Arrow"])
