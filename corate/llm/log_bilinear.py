"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (NCE; Mnih and Teh, ICML 2012).

The embeddings of the previous two symbols are projected by position-specific matrices and summed. A symbol's logit is
the inner product of that prediction with its target embedding, plus its bias and its log frequency.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Terminates every sequence and also pads the context at its start.
END_SYMBOL = 0
# Number of examples that share one set of noise samples, which turns the noise terms into matrix products.
EXAMPLES_PER_DRAW = 64
# Up to this many symbols, normalizers are precomputed for all contexts. Above it, tasks compute them on demand.
MAX_TABULATED_SYMBOLS = 2048
_SCORES_PER_BATCH = 2**22


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    The ``word_symbols`` most frequent words get dedicated embeddings (all words in the in-memory vocabulary if None).
    The rest share the embeddings of the ``ending_symbols`` most frequent suffixes. Time per token grows with the sum
    of the two.

    Each epoch is split into ``syncs`` shards. Each task trains on ``tokens_per_task`` tokens of a shard, and the
    resulting models are averaged. The learning rate decays from ``first_rate`` to ``last_rate`` over the whole run.
    """

    dimensions: int = 16
    noise_samples: int = 16
    batch_size: int = 2048
    epochs: int = 1
    syncs: int = 4
    tokens_per_task: int = 2_000_000
    first_rate: float = 0.04
    last_rate: float = 0.005
    seed: int = 0
    word_symbols: int | None = 384
    ending_symbols: int = 638


def build_examples(symbols: np.ndarray) -> np.ndarray:
    """Build a (3, n) trigram array from concatenated sequences. Its rows hold the symbols at t-1, t-2 and t."""
    examples = np.full((3, len(symbols)), END_SYMBOL, symbols.dtype)
    examples[0, 1:], examples[1, 2:], examples[2] = symbols[:-1], symbols[:-2], symbols
    examples[1, examples[0] == END_SYMBOL] = END_SYMBOL
    return examples


@dataclass(frozen=True)
class LogBilinear:
    """Model state: symbol ``frequencies`` (also the noise distribution) and all ``weights`` packed into one matrix."""

    frequencies: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, settings: TrainingSettings
    ) -> "LogBilinear":
        """Initialize a model that approximates the unigram distribution in every context."""
        n_symbols = len(frequencies)
        dim = settings.dimensions
        shape = (2 * n_symbols + 2 * dim + math.ceil(n_symbols / dim), dim)
        model = cls(
            frequencies,
            np.random.default_rng(settings.seed)
            .normal(0, 0.05, shape)
            .astype(np.float32),
        )
        _, _, projections, biases = model._parts(model.weights)
        projections[:], biases[:] = np.eye(dim), 0
        return model

    def trained(
        self,
        chunks: Iterable[np.ndarray],
        rate: float,
        settings: TrainingSettings,
        rng: np.random.Generator,
    ) -> tuple["LogBilinear", int]:
        """Run one pass of Adam over the sequence chunks and return the new model and the number of symbols seen."""
        model = LogBilinear(self.frequencies, self.weights.copy())
        first_moment = np.zeros_like(model.weights)
        second_moment = np.zeros_like(model.weights)
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        draws_per_step = math.ceil(settings.batch_size / EXAMPLES_PER_DRAW)
        n_steps = 0
        n_seen = 0
        for symbols in chunks:
            n_draws = math.ceil(len(symbols) / EXAMPLES_PER_DRAW)
            shuffled_indices = np.resize(
                rng.permutation(len(symbols)), (n_draws, EXAMPLES_PER_DRAW)
            )
            examples = build_examples(symbols).take(shuffled_indices, axis=1)
            noise = np.searchsorted(
                noise_cdf, rng.random((n_draws, settings.noise_samples))
            )
            for start in range(0, n_draws, draws_per_step):
                batch = slice(start, start + draws_per_step)
                gradient = model.gradient(
                    examples[:, batch].astype(np.intp), noise[batch]
                )
                n_steps += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_corrected_rate = (
                    float(rate) * math.sqrt(1 - 0.99**n_steps) / (1 - 0.9**n_steps)
                )
                model.weights[:] += (
                    bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 0.01)
                )
            n_seen += len(symbols)
        return model, n_seen

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient, contrasting each target with its group's ``noise`` samples."""
        contexts, targets, projections, biases = self._parts(self.weights)
        *context_symbols, symbols = examples
        inputs = [contexts.take(context, axis=0) for context in context_symbols]
        predicted = inputs[0] @ projections[0] + inputs[1] @ projections[1]
        positives = targets.take(symbols, axis=0)
        negatives = targets.take(noise, axis=0)

        # The log-frequency term in a symbol's logit cancels against that of the noise distribution.
        nce_biases = biases - math.log(noise.shape[1])
        grad_pos = (
            1
            - _sigmoid(
                np.einsum("ged,ged->ge", predicted, positives)
                + nce_biases.take(symbols)
            )[..., None]
        )
        grad_neg = -_sigmoid(
            predicted @ negatives.mT + nce_biases.take(noise)[:, None, :]
        )
        grad_predicted = grad_pos * positives + grad_neg @ negatives

        gradient = np.zeros_like(self.weights)
        grad_contexts, grad_targets, grad_projections, grad_biases = self._parts(
            gradient
        )
        _scatter_add_rows(grad_targets, symbols, grad_pos * predicted)
        _scatter_add_rows(grad_targets, noise, grad_neg.mT @ predicted)
        _scatter_add_rows(grad_biases, symbols, grad_pos)
        _scatter_add_rows(grad_biases, noise, np.einsum("gen->gn", grad_neg))
        for position, context in enumerate(context_symbols):
            grad_projections[position] = (inputs[position].mT @ grad_predicted).sum(
                axis=0
            )
            _scatter_add_rows(
                grad_contexts, context, grad_predicted @ projections[position].T
            )
        return gradient

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's natural log probability, computing the normalizer once per distinct context."""
        contexts, targets, projections, biases = self._parts(self.weights)
        (last, second_last), context_ids = np.unique(
            examples[:2], axis=1, return_inverse=True
        )
        predicted = (
            contexts[last] @ projections[0] + contexts[second_last] @ projections[1]
        )
        offsets = (biases + np.log(self.frequencies)).astype(predicted.dtype)
        log_normalizers = []
        for batch in np.array_split(
            predicted, 1 + len(predicted) * len(targets) // _SCORES_PER_BATCH
        ):
            logits = batch @ targets.T + offsets
            max_logits = logits.max(axis=1)
            log_normalizers.append(
                max_logits + np.log(np.exp(logits - max_logits[:, None]).sum(axis=1))
            )
        target_logits = (
            np.einsum("ij,ij->i", predicted[context_ids], targets[examples[2]])
            + offsets[examples[2]]
        )
        return target_logits - np.concatenate(log_normalizers)[context_ids]

    def normalised(self) -> "NextSymbol | LogBilinear":
        """Return lookup tables for faster ``log_probabilities``, or this model if the tables would be too large.

        An exponentiated logit factorizes into one term per context position, so a single matrix product
        sums it over all symbols for every possible context.
        """
        if len(self.frequencies) > MAX_TABULATED_SYMBOLS:
            return self
        contexts, targets, projections, biases = self._parts(
            self.weights.astype(np.float64)
        )
        logits = contexts @ projections @ targets.T
        logits[0] += biases + np.log(self.frequencies)
        logits -= logits.max(axis=2, keepdims=True)
        log_normalizers = np.log(np.exp(logits[0]) @ np.exp(logits[1]).T)
        return NextSymbol(
            *logits.astype(np.float32), log_normalizers.astype(np.float32)
        )

    def _parts(self, matrix: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a weight-shaped matrix into views: context embeddings, target embeddings, projections and biases."""
        n_symbols = len(self.frequencies)
        dim = matrix.shape[1]
        contexts, targets, projections, biases = np.split(
            matrix, np.cumsum([n_symbols, n_symbols, 2 * dim])
        )
        return (
            contexts,
            targets,
            projections.reshape(2, dim, dim),
            biases.ravel()[:n_symbols],
        )


@dataclass(frozen=True)
class NextSymbol:
    """Precomputed logit contributions of the ``last`` and ``second_last`` symbols, and per-context log normalizers."""

    last: np.ndarray
    second_last: np.ndarray
    log_totals: np.ndarray

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's natural log probability."""
        last, second_last, symbols = examples
        return (
            self.last[last, symbols]
            + self.second_last[second_last, symbols]
            - self.log_totals[last, second_last]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add in place, accumulating duplicate indices. ``np.add.at`` is many times slower on unpickled weights."""
    flat_indices = (
        np.arange(matrix.size).reshape(len(matrix), -1).take(row_indices, axis=0)
    )
    matrix += np.bincount(flat_indices.ravel(), values.ravel(), matrix.size).reshape(
        matrix.shape
    )
