"""A log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the two context embeddings, each multiplied by its position matrix. A symbol's logit
is the dot product of its target embedding with that vector, plus a bias and its log frequency (Mnih and Teh, 2012).
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.ragged import Ragged

# End-of-sequence symbol, also used to pad the context at the start of a sequence.
EOS_ID = 0

_NOISE_SAMPLES = 16
_TOKENS_PER_DRAW = 32
_SMALLEST_BATCH, _LARGEST_BATCH = 256, 4096
_TARGET_STEPS = 100
_SCORING_BATCH_SIZE = 1 << 14
_MOMENTUM, _MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model whose ``parameters`` are one flat array, so they can be updated and averaged together."""

    frequencies: np.ndarray
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dimensions: int) -> "LogBilinear":
        """Initialize a model close to the unigram distribution ``frequencies``, which is also the noise distribution."""
        num_params = 2 * (len(frequencies) + dimensions) * dimensions + len(frequencies)
        model = cls(
            frequencies,
            dimensions,
            np.random.default_rng(0).normal(0, 0.03, num_params).astype(np.float32),
        )
        _, position_matrices, _, biases = model._parts(model.parameters)
        position_matrices[:], biases[:] = np.eye(dimensions), 0
        return model

    def parameters_after(
        self, sequences: Ragged, start_lr: float, end_lr: float, seed: int
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam over shuffled tokens, with a linear learning rate schedule."""
        rng = np.random.default_rng(seed)
        parameters = self.parameters.copy()
        trigrams = _trigrams(sequences)
        num_tokens = trigrams.shape[1]
        num_groups = (
            np.clip(num_tokens // _TARGET_STEPS, _SMALLEST_BATCH, _LARGEST_BATCH)
            // _TOKENS_PER_DRAW
        )
        num_steps = -(-num_tokens // (num_groups * _TOKENS_PER_DRAW))
        batch_indices = np.resize(
            rng.permutation(num_tokens), (num_steps, num_groups, _TOKENS_PER_DRAW)
        )
        noise_ids = rng.choice(
            len(self.frequencies),
            (num_steps, num_groups, _NOISE_SAMPLES),
            p=self.frequencies,
        )

        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step, lr in enumerate(
            np.linspace(start_lr, end_lr, num_steps, endpoint=False).tolist()
        ):
            gradient = self.gradient(
                parameters,
                trigrams[:, batch_indices[step]].astype(np.intp),
                noise_ids[step],
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient * gradient - second_moment)
            # An epsilon of 1 prevents full-size updates to a rare symbol based on a single token.
            denominator = np.sqrt(second_moment / (1 - _MEMORY ** (step + 1))) + 1
            parameters += (
                lr / (1 - _MOMENTUM ** (step + 1)) * first_moment / denominator
            )
        return parameters

    def gradient(
        self, parameters: np.ndarray, trigrams: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood. Tokens in the same group share their ``noise_ids``."""
        context_embeddings, position_matrices, target_embeddings, biases = self._parts(
            parameters
        )
        context_ids = trigrams[:2].reshape(2, -1)
        target_ids = trigrams[2]
        context_vectors = context_embeddings.take(context_ids, 0)
        target_vectors = target_embeddings.take(target_ids, 0)
        noise_vectors = target_embeddings.take(noise_ids, 0)
        predicted = (
            (context_vectors @ position_matrices)
            .sum(axis=0)
            .reshape(target_vectors.shape)
        )

        def nce_sigmoid(logits: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(
                0.5 * (logits - float(np.log(noise_ids.shape[1])))
            )

        grad_positive = 1 - nce_sigmoid(
            np.einsum("gtd,gtd->gt", predicted, target_vectors) + biases[target_ids]
        )
        grad_negative = -nce_sigmoid(
            predicted @ noise_vectors.mT + biases[noise_ids][:, None]
        )
        grad_predicted = (
            grad_positive[..., None] * target_vectors + grad_negative @ noise_vectors
        ).reshape(-1, self.dimensions)

        num_symbols = len(biases)
        gradients = [
            _sum_by_symbol(
                context_ids, grad_predicted @ position_matrices.mT, num_symbols
            ),
            context_vectors.mT @ grad_predicted,
            _sum_by_symbol(
                target_ids, grad_positive[..., None] * predicted, num_symbols
            )
            + _sum_by_symbol(noise_ids, grad_negative.mT @ predicted, num_symbols),
            _sum_by_symbol(target_ids, grad_positive, num_symbols)
            + _sum_by_symbol(noise_ids, grad_negative.sum(axis=1), num_symbols),
        ]
        return np.concatenate(gradients, axis=None, dtype=np.float32)

    def log_normalizers(self) -> np.ndarray:
        """Return the exact log partition function for every context.

        Each logit is a sum of one term per context symbol, so the sums of exponentials reduce to one matrix product.
        """
        context_embeddings, position_matrices, target_embeddings, biases = self._parts(
            self.parameters
        )
        logit_terms = context_embeddings @ position_matrices @ target_embeddings.T
        logit_terms[0] += biases + np.log(self.frequencies)
        max_terms = logit_terms.max(axis=2, keepdims=True)
        exp_lag2, exp_lag1 = np.exp(logit_terms - max_terms)
        return np.log(exp_lag2 @ exp_lag1.T) + max_terms[0] + max_terms[1].T

    def log_probabilities(
        self, sequences: Ragged, log_normalizers: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability, normalized over all symbols."""
        context_embeddings, position_matrices, target_embeddings, biases = self._parts(
            self.parameters
        )
        projections = context_embeddings @ position_matrices
        logit_offsets = biases + np.log(self.frequencies)
        trigrams = _trigrams(sequences)
        log_probs = np.empty(len(sequences.values))
        for start in range(0, len(log_probs), _SCORING_BATCH_SIZE):
            lag2_ids, lag1_ids, target_ids = trigrams[
                :, start : start + _SCORING_BATCH_SIZE
            ].astype(np.intp)
            predicted = projections[0].take(lag2_ids, 0) + projections[1].take(
                lag1_ids, 0
            )
            logits = (
                np.einsum("td,td->t", predicted, target_embeddings.take(target_ids, 0))
                + logit_offsets[target_ids]
            )
            log_probs[start : start + len(target_ids)] = (
                logits - log_normalizers[lag2_ids, lag1_ids]
            )
        return log_probs

    def _parts(self, parameters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context embeddings, position matrices, target embeddings and biases."""
        num_symbols = len(self.frequencies)
        dim = self.dimensions
        context_embeddings, position_matrices, target_embeddings, biases = np.split(
            parameters, np.cumsum([num_symbols, 2 * dim, num_symbols]) * dim
        )
        return (
            context_embeddings.reshape(num_symbols, dim),
            position_matrices.reshape(2, dim, dim),
            target_embeddings.reshape(num_symbols, dim),
            biases,
        )


def _trigrams(sequences: Ragged) -> np.ndarray:
    lag1_ids = sequences.lagged(EOS_ID)
    return np.stack([lag1_ids.lagged(EOS_ID).values, lag1_ids.values, sequences.values])


def _sum_by_symbol(
    symbol_ids: np.ndarray, rows: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Sum ``rows`` by symbol ID and return the flattened result."""
    dim = rows.size // symbol_ids.size
    return np.bincount(
        (symbol_ids.reshape(-1, 1) * dim + np.arange(dim)).ravel(),
        rows.ravel(),
        num_symbols * dim,
    )
