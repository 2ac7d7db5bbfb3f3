"""Bayesian language identification from a document's text, declared language and URL.

A language's posterior is the product of three factors: the likelihood of the text's byte trigrams, the likelihood of
the declared language, and a per-host prior. The prior is smoothed hierarchically (corpus, suffix, domain, host). Each
level excludes the votes of the level below it to avoid double counting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import (
    flatten_bytes,
    list_array,
    apply_text_udf,
    offsets_to_segment_ids,
    segment_sums,
    slice_text_batches,
)
from corate.llm.frames import Keyed, materialize, text_or_empty
from corate.llm.joins import salted_join

# Catch-all label for languages the model wasn't trained on. Its trigram distribution is uniform.
UNDETERMINED = "und"
# Bounds the model size: it is serialised with the tasks and takes 256 kB per language.
MAX_LANGUAGES = 256
# Weight of navigation, asides and footers relative to the main text, since they often aren't translated.
MARGIN_WEIGHT = 0.2
# Fraction of a text assumed to be language-independent noise, such as names and quotations.
FOREIGN_SHARE = 0.1
# Pseudo-count, in documents, given to the parent level's distribution or to an initial estimate.
PRIOR_WEIGHT = 10.0
# Initial estimates of declared-language accuracy, and of how strongly a country suffix favours its language.
DECLARED_ACCURACY = 0.9
SUFFIX_ODDS = 10.0
# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_GRAM_BITS = 16
_URL_LEVELS = ["suffix", "domain", "host"]


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed trigrams against ``UNDETERMINED``, which is listed last."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> "TextModel":
        """Fit the model on the trigram counts of every ``text`` that has a ``lang`` label.

        With no labelled rows, the model contains only ``UNDETERMINED``. If there are more than ``max_languages``
        distinct labels, raises ``ValueError`` rather than dropping any.
        """
        examples = labelled.select(
            _language_code(F.col("lang")).alias("lang"), text_or_empty().alias("text")
        )
        examples = examples.filter(F.col("lang") != UNDETERMINED)
        languages = sorted(
            row.lang
            for row in examples.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"There are more than {max_languages} language labels; raise max_languages."
            )

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) << _GRAM_BITS, np.int64)
            for batch in slice_text_batches(batches):
                trigrams, offsets = _hash_trigrams(batch["text"])
                np.add.at(
                    counts,
                    (np.asarray(batch["number"]) << _GRAM_BITS)[
                        offsets_to_segment_ids(offsets)
                    ]
                    + trigrams,
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        indexed = examples.select(
            (_language_index(languages, F.col("lang")) - 1).alias("number"), "text"
        )
        sparse_counts = (
            indexed.mapInArrow(count_trigrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, 2**_GRAM_BITS))
        counts.flat[np.asarray(sparse_counts[0])], counts[-1] = (
            np.asarray(sparse_counts[1]),
            1,
        )
        ratios = counts / np.maximum(
            counts.mean(axis=1, keepdims=True), 2.0**-_GRAM_BITS
        )
        return cls(
            [*languages, UNDETERMINED],
            np.log((1 - FOREIGN_SHARE) * ratios + FOREIGN_SHARE).astype(np.float32),
        )

    def weigh(self, texts: pa.Array, margins: pa.Array) -> pa.Array:
        """Return per-language log-likelihoods for each text and its margin text, or null if neither has letters."""
        log_likelihoods, n_trigrams = 0, 0
        for part, weight in [(texts, 1.0), (margins, MARGIN_WEIGHT)]:
            trigrams, offsets = _hash_trigrams(part)
            # Divide by 3 because each byte appears in three overlapping trigrams.
            log_likelihoods += (
                weight
                / 3
                * np.column_stack(
                    [
                        segment_sums(ratios.take(trigrams), offsets)
                        for ratios in self.log_ratios
                    ]
                )
            )
            n_trigrams += np.diff(offsets)
        scores = list_array(
            log_likelihoods.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return scores.take(pa.array(np.arange(len(texts)), mask=n_trigrams == 0))


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    text: Column | None = None,
    declared: Column | None = None,
    address: Column | None = None,
    id_column: str = "doc_id",
    margin: Column | None = None,
) -> DataFrame:
    """Add the most likely ``language``, its posterior ``language_confidence`` and a ``has_letters`` flag to each row.

    ``declared`` is a language tag and ``address`` is a URL or host. Null tags are ignored, and null addresses are
    grouped as one host. Rows whose text is null, empty or has no letters are classified from the other signals and
    don't contribute to the priors; duplicate rows each contribute. Text that fits no known language is labelled
    ``UNDETERMINED``. Ties are broken alphabetically. ``margin`` is secondary text weighted by ``MARGIN_WEIGHT``.
    """
    keyed = Keyed.of(docs, id_column)
    return keyed.attach(
        _predict_languages(keyed, model, text, declared, address, margin)
    )


def identify_page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Run ``identify_languages`` on web pages with ``page_id``, ``url`` and ``html`` columns.

    Text from all elements is used; only markup, entities, comments, scripts and styles are stripped. Navigation,
    asides and footers are passed as ``margin``. Null HTML is treated as an empty page and classified by its URL.
    """
    declared = F.regexp_extract(
        text_or_empty("html"), r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1
    )
    text, margin = extract_visible_text(text_or_empty("html"))
    return identify_languages(
        pages, model, text, declared, F.col("url"), "page_id", margin
    )


def filter_known_languages(
    docs: DataFrame, model: TextModel, min_confidence: float = 0.5
) -> DataFrame:
    """Keep documents that contain letters and match one of the model's languages with at least ``min_confidence``.

    Rows are returned unchanged. ``lang`` is used as the declared language and ``source`` as the host. If the model
    has no trained languages, only documents without letters are dropped.
    """
    keyed = Keyed.of(docs)
    predictions = _predict_languages(keyed, model, None, F.col("lang"), F.col("source"))
    is_known = (F.col("language") != UNDETERMINED) | F.lit(
        model.languages == [UNDETERMINED]
    )
    rejected = predictions.filter(
        ~(
            F.col("has_letters")
            & is_known
            & (F.col("language_confidence") >= min_confidence)
        )
    )
    return keyed.without(rejected)


def extract_visible_text(html: Column) -> tuple[Column, Column]:
    """Split a page's visible text into main text and margin text (navigation, asides and footers)."""
    visible_html = F.regexp_replace(
        html, r"(?is)<(script|style)[\s>].*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", " "
    )
    margin_pattern, markup_pattern = (
        r"(?is)<(nav|aside|footer)[\s>].*?(?:</\1\s*>|\z)",
        r"<[a-zA-Z/!?][^<>]*>|&#?\w+;",
    )
    margin_html = F.array_join(
        F.regexp_extract_all(visible_html, F.lit(margin_pattern), 0), " "
    )
    return F.regexp_replace(
        visible_html, f"{margin_pattern}|{markup_pattern}", " "
    ), F.regexp_replace(margin_html, markup_pattern, " ")


def _predict_languages(
    keyed: Keyed,
    model: TextModel,
    text: Column | None,
    declared: Column | None,
    address: Column | None,
    margin: Column | None = None,
) -> DataFrame:
    languages = model.languages
    text = text_or_empty() if text is None else F.coalesce(text, F.lit(""))
    # Indices are 1-based. A declared language that isn't in the model maps to UNDETERMINED.
    declared_index = _language_index(languages, _language_code(F.lit(declared)))
    features = keyed.select(
        likelihoods=apply_text_udf(
            model.weigh, "array<double>", text, F.coalesce(F.lit(margin), F.lit(""))
        ),
        claim=F.when(declared_index == 0, len(languages))
        .otherwise(declared_index)
        .cast("int"),
        **_parse_url_levels(F.lit(address)),
    )
    # Subtract the maximum log-likelihood before exponentiating to avoid underflow on long texts.
    features = features.withColumn("best", F.array_max("likelihoods"))
    features = features.withColumn(
        "likelihoods", F.transform("likelihoods", lambda x: F.exp(x - F.col("best")))
    )
    zero_vector = F.array_repeat(F.lit(0.0), len(languages))
    features = materialize(
        features.withColumn(
            "vote", F.coalesce(_normalise(F.col("likelihoods")), zero_vector)
        )
    )

    agreement = F.when(
        F.col("likelihoods").isNotNull(), F.element_at("vote", F.col("claim"))
    )
    n_correct, n_declared = features.agg(F.sum(agreement), F.count(agreement)).first()
    accuracy = ((n_correct or 0) + PRIOR_WEIGHT * DECLARED_ACCURACY) / (
        n_declared + PRIOR_WEIGHT
    )
    declared_odds = accuracy / (1 - accuracy) * max(len(languages) - 1, 1)

    def compute_joint_score(prior: Column, index: Column) -> Column:
        text_likelihood = F.coalesce(F.get("likelihoods", index), F.lit(1.0))
        return (
            prior
            * text_likelihood
            * F.when(F.col("claim") == index + 1, declared_odds).otherwise(1.0)
        )

    priors = _smooth_with_prior(F.col("prior"), F.col("host_votes"), F.col("vote"))
    posteriors = salted_join(
        features, _compute_host_priors(features, languages), ["host"], ["row"]
    ).select(
        "row",
        _normalise(F.transform(priors, compute_joint_score)).alias("posterior"),
        F.col("likelihoods").isNotNull().alias("has_letters"),
    )
    best_index = F.array_position("posterior", F.array_max("posterior")).cast("int")
    confidence = F.round(F.array_max("posterior"), 6).alias("language_confidence")
    return posteriors.select(
        "row",
        F.element_at(F.lit(languages), best_index).alias("language"),
        confidence,
        "has_letters",
    )


def _compute_host_priors(features: DataFrame, languages: list[str]) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a leave-one-out ``prior`` estimated from the other hosts."""

    def sum_votes(votes: DataFrame, column: str, levels: list[str]) -> DataFrame:
        sums = F.array(
            [
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(len(languages))
            ]
        )
        return votes.groupBy(*levels).agg(
            sums.alias(f"{levels[-1] if levels else 'all'}_votes")
        )

    hosts = materialize(sum_votes(features, "vote", _URL_LEVELS))
    domains = sum_votes(hosts, "host_votes", _URL_LEVELS[:2])
    suffixes = sum_votes(hosts, "host_votes", _URL_LEVELS[:1])
    corpus_votes = sum_votes(hosts, "host_votes", []).first()[0]
    base_weights = [
        (votes + 1)
        * F.when(
            F.col("suffix").isin(COUNTRY_SUFFIXES.get(language, [])), SUFFIX_ODDS
        ).otherwise(1.0)
        for language, votes in zip(languages, corpus_votes)
    ]
    suffix_prior = _smooth_with_prior(
        _normalise(F.array(base_weights)), F.col("suffix_votes"), F.col("domain_votes")
    )
    domains = salted_join(materialize(domains), suffixes, ["suffix"], ["domain"])
    domains = domains.select("domain", "domain_votes", suffix_prior.alias("prior"))
    domain_prior = _smooth_with_prior(
        F.col("prior"), F.col("domain_votes"), F.col("host_votes")
    )
    hosts = salted_join(hosts, domains, ["domain"], ["host"])
    return materialize(hosts.select("host", "host_votes", domain_prior.alias("prior")))


def _smooth_with_prior(prior: Column, votes: Column, own_votes: Column) -> Column:
    """Return the distribution of ``votes`` excluding ``own_votes``, Dirichlet-smoothed towards ``prior``."""
    other_votes = F.zip_with(
        votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(prior, other_votes, lambda prob, count: PRIOR_WEIGHT * prob + count)
    )


def _normalise(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights, lambda x: x / total),
    )


def _parse_url_levels(address: Column) -> dict[str, Column]:
    """Extract the host, registered domain and suffix (TLD). A host without dots is its own domain and has no suffix."""
    address = F.lower(F.trim(F.coalesce(address.cast("string"), F.lit(""))))
    host = F.regexp_extract(
        address, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)", 1
    )
    domain = F.when(
        host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"),
        F.substring_index(host, ".", -3),
    )
    suffix = F.regexp_extract(host, r"\.([^.]*)$", 1)
    return {
        "suffix": suffix,
        "domain": domain.otherwise(F.substring_index(host, ".", -2)),
        "host": host,
    }


def _language_code(tag: Column) -> Column:
    """Return the primary language subtag of a tag like ``en-GB``, or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1), F.lit("")
    )


def _language_index(languages: list[str], code: Column) -> Column:
    return F.array_position(F.lit(languages).cast("array<string>"), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte, and return the hashes with per-text offsets.

    A-Z is lower-cased and non-ASCII bytes count as letters. All other bytes and text boundaries count as whitespace.
    """
    data, offsets = flatten_bytes(texts)
    lower = data | np.uint8(0x20)
    letters = np.where(
        data >= 0x80, data, lower * ((lower >= ord("a")) & (lower <= ord("z")))
    )
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    centres = np.flatnonzero(padded[1:-1] > 0)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).take(centres)
    hashed = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _GRAM_BITS)
    return hashed.astype(np.intp), np.searchsorted(
        centres, offsets + np.arange(len(offsets))
    )
