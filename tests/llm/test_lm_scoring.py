import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corate.llm import lm_scoring
from corate.llm.lm_scoring import Vocabulary, score_documents
from corate.llm.log_bilinear import LogBilinear, TrainingSettings
from tests.llm.corpora import (
    documents,
    generate_text,
    table,
    generate_texts_with_duplicates,
)


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def random_model(n_symbols):
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(
        rng.dirichlet(np.ones(n_symbols)), TrainingSettings(dimensions=3)
    )
    return LogBilinear(model.frequencies, rng.normal(0, 0.7, model.weights.shape))


def reference_score(model, last, second_last, symbol):
    contexts, targets, mappings, biases = model._parts(model.weights)
    return (
        contexts[last] @ mappings[0] + contexts[second_last] @ mappings[1]
    ) @ targets[symbol] + biases[symbol]


def test_probabilities_match_softmax_of_scores():
    model = random_model(7)
    for context in [(0, 0), (3, 5), (6, 1)]:
        weights = model.frequencies * np.exp(
            [reference_score(model, *context, symbol) for symbol in range(7)]
        )
        examples = np.array([(*context, symbol) for symbol in range(7)]).T
        for variant in (model, model.normalised()):
            assert np.exp(variant.log_probabilities(examples)) == pytest.approx(
                weights / weights.sum(), 1e-5
            )


def test_gradient_matches_numerical_gradient_of_nce_objective():
    model = random_model(5)
    rng = np.random.default_rng(1)
    examples = rng.integers(0, 5, (3, 2, 4))
    noise = rng.integers(0, 5, (2, 3))

    def nce_objective(weights):
        total = 0
        perturbed_model = LogBilinear(model.frequencies, weights)
        for noise_idx, example_idx in np.ndindex(2, 4):
            *context, symbol = examples[:, noise_idx, example_idx]
            positive, *negatives = (
                math.exp(reference_score(perturbed_model, *context, candidate))
                for candidate in [symbol, *noise[noise_idx]]
            )
            total += math.log(positive / (positive + 3)) + sum(
                math.log(3 / (negative + 3)) for negative in negatives
            )
        return total

    steps = 1e-6 * np.eye(model.weights.size).reshape(-1, *model.weights.shape)
    numerical_gradient = [
        (nce_objective(model.weights + step) - nce_objective(model.weights - step))
        / 2e-6
        for step in steps
    ]
    assert model.gradient(examples, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_symbol_mass_equals_sum_of_smoothed_word_counts(spark):
    counts = Counter(tokenize(generate_text(random.Random(0), 5000, "de")))
    vocabulary = Vocabulary.of(
        table(spark, counts.items(), "word binary, count long"),
        10**6,
        TrainingSettings(),
    )
    encoded = (
        vocabulary.encode(pa.array([word.decode() for word in counts]))
        .field("symbols")
        .to_pylist()
    )
    expected_masses = np.where(
        np.arange(len(vocabulary.masses)) < vocabulary.n_own, 0, 0.1
    )
    for symbols, count in zip(encoded, counts.values()):
        expected_masses[int.from_bytes(symbols[:2], "little")] += count + 0.1
    assert vocabulary.masses == pytest.approx(expected_masses)


@pytest.mark.parametrize("max_common_words", [2_000_000, 200])
def test_counts_and_base_scores_match_brute_force(spark, max_common_words):
    texts = [
        *generate_texts_with_duplicates(0),
        "TH Th É é",
        "w" * 99,
        "w" * 99,
        generate_text(random.Random(1), 100_000),
    ]
    counts = Counter(
        token
        for doc_id, text in enumerate(texts)
        if doc_id % 4
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = score_documents(
        documents(spark, texts),
        F.col("doc_id") % 4 > 0,
        max_common_words=max_common_words,
    )
    assert result.count() == len(texts)
    for row in result.collect():
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("word_symbols", [20, None], ids=["few words", "every word"])
def test_score_is_sum_of_normalised_token_log_probabilities(
    spark, monkeypatch, word_symbols
):
    rng = random.Random(3)
    captured = []
    original_train = lm_scoring.train
    monkeypatch.setattr(
        lm_scoring,
        "train",
        lambda *args: captured.extend([args[1], original_train(*args)]) or captured[1],
    )
    texts = [generate_text(rng, 3000, lang) for lang in ("en", "de", "fr")] + [
        f"{generate_text(rng, 12)} Unheard-of",
        None,
    ]
    settings = TrainingSettings(word_symbols=word_symbols, ending_symbols=10)
    scored_rows = (
        score_documents(documents(spark, texts), F.col("doc_id") < 3, settings)
        .filter("doc_id >= 3")
        .collect()
    )

    (vocabulary, model), counts = captured, Counter(
        token for text in texts[:3] for token in tokenize(text)
    )
    top_words = [
        b"",
        *sorted(counts.keys() - {b""}, key=lambda word: (-counts[word], word))[
            :word_symbols
        ],
    ]
    word_to_symbol = {word: idx for idx, word in enumerate(top_words)}
    suffixes = vocabulary.endings.to_pylist()
    assert len(model.frequencies) == len(top_words) + len(suffixes) + 1

    def get_symbol(word):
        return word_to_symbol.get(
            word, len(top_words) + [*suffixes, word[-3:]].index(word[-3:])
        )

    for row in scored_rows:
        context, expected = (0, 0), 0
        for token in tokenize(row.text):
            symbol = get_symbol(token)
            scores = [
                reference_score(model, *context, candidate)
                for candidate in range(len(model.frequencies))
            ]
            weights = model.frequencies * np.exp(scores)
            mass = sum(
                n + 0.1 for word, n in counts.items() if get_symbol(word) == symbol
            ) + 0.1 * (token not in word_to_symbol)
            expected += math.log10(
                weights[symbol] / weights.sum() * (counts[token] + 0.1) / mass
            )
            context = symbol, context[0]
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_ordered_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"part{pos % 5}word{rng.randrange(8)}" for pos in range(100))
        for _ in range(400)
    ]
    texts += [" ".join(rng.sample(text.split(), 100)) for text in texts[380:]]
    scored_df = score_documents(
        documents(spark, texts), F.col("doc_id") < 380, TrainingSettings(batch_size=256)
    )
    held_out = scored_df.filter("doc_id >= 380").orderBy("doc_id").collect()
    for ordered, shuffled in zip(held_out[:20], held_out[20:], strict=True):
        assert shuffled.score < ordered.base_score < ordered.score
        assert ordered.score == pytest.approx(100 * math.log10(1 / 8), rel=0.1)


def test_base_score_is_zero_without_training_documents(spark):
    for row in score_documents(
        documents(spark, ["a b", None]), F.lit(None).cast("boolean")
    ).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (
            0,
            0,
            pytest.approx(0),
        )
        assert row.score < 0
