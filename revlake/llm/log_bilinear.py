"""Log-bilinear model for next-symbol prediction, trained with noise-contrastive estimation (Mnih and Teh, 2012).

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A symbol's score is
the dot product of that vector and its output embedding, plus its bias and log-frequency, so an untrained model equals
the unigram model. Training discriminates the target from noise samples drawn from the unigram distribution; only
scoring normalises over all symbols.
"""

import math

import numpy as np

_BATCH = 2048
_NOISE_SAMPLES = 24
_CONTEXTS_PER_PRODUCT = 2048


class LogBilinear:
    """A model over symbols 0 to n - 1 with the given `frequencies`. Symbol n is the start-of-text marker.

    All weights are views into the flat `parameters` array, so models can be averaged.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int = 2,
        dimensions: int = 16,
        seed: int = 0,
    ):
        self.prior = frequencies / frequencies.sum()
        self.context = context
        self.dimensions = dimensions
        self.start = len(frequencies)
        num_symbols = len(frequencies)
        self._shapes = [
            (num_symbols + 1, dimensions),
            (context, dimensions, dimensions),
            (num_symbols, dimensions),
            (num_symbols,),
        ]
        self.parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        inputs, positions, _, _ = self._parts(self.parameters)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.eye(dimensions)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's normalised probability. `contexts` has one row per position.

        The softmax normaliser is computed once per distinct context, using batched products with all output embeddings.
        """
        inputs, positions, outputs, biases = self._parts(self.parameters)
        shape = (self.start + 1,) * self.context
        context_ids, inverse = np.unique(
            np.ravel_multi_index(contexts, shape), return_inverse=True
        )
        predicted = sum(
            table[symbols]
            for table, symbols in zip(
                inputs @ positions, np.unravel_index(context_ids, shape)
            )
        )
        offsets = (biases + np.log(self.prior)).astype(np.float32)
        log_normalisers = np.empty(len(context_ids))
        for start in range(0, len(context_ids), _CONTEXTS_PER_PRODUCT):
            block = slice(start, start + _CONTEXTS_PER_PRODUCT)
            scores = predicted[block] @ outputs.T
            scores += offsets
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalisers[block] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        log_probs = offsets[targets] - log_normalisers[inverse]
        for start in range(0, len(targets), 16 * _BATCH):
            block = slice(start, start + 16 * _BATCH)
            log_probs[block] += np.einsum(
                "ij,ij->i", predicted[inverse[block]], outputs[targets[block]]
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss, with `noise` samples shared across the batch."""
        inputs, positions, outputs, biases = self._parts(self.parameters)
        predicted = sum(
            table[symbols] for table, symbols in zip(inputs @ positions, contexts)
        )
        target_vectors = outputs[targets]
        log_samples = math.log(len(noise))
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + biases[targets]
                - log_samples
            )
            - 1
        )
        noise_errors = _sigmoid(
            predicted @ outputs[noise].T + biases[noise] - log_samples
        )

        gradient = np.zeros_like(self.parameters)
        grad_input, grad_position, grad_output, grad_bias = self._parts(gradient)
        grad_output += _sum_by_symbol(
            targets, target_errors[:, None] * predicted, self.start
        )
        grad_output += _sum_by_symbol(noise, noise_errors.T @ predicted, self.start)
        grad_bias += np.bincount(targets, target_errors, self.start)
        grad_bias += np.bincount(noise, noise_errors.sum(axis=0), self.start)
        grad_prediction = (
            target_errors[:, None] * target_vectors + noise_errors @ outputs[noise]
        )
        for position, symbols in enumerate(contexts):
            grad_symbol = _sum_by_symbol(symbols, grad_prediction, self.start + 1)
            grad_input += grad_symbol @ positions[position].T
            grad_position[position] = inputs.T @ grad_symbol
        return gradient

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views of the input embeddings, position matrices, output embeddings and biases."""
        ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, ends[:-1]), self._shapes)
        ]


class Trainer:
    """Updates a model in place with AdaGrad, keeping optimiser state across calls to `learn`."""

    def __init__(self, model: LogBilinear, rate: float, seed: list[int]):
        self._model = model
        self._rate = rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.parameters)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass over the examples in shuffled mini-batches."""
        batches = np.array_split(
            self._random.permutation(len(targets)), math.ceil(len(targets) / _BATCH)
        )
        noise_samples = self._random.choice(
            self._model.start, (len(batches), _NOISE_SAMPLES), p=self._model.prior
        )
        for batch, noise in zip(batches, noise_samples):
            gradient = self._model.gradient(contexts[:, batch], targets[batch], noise)
            self._squares += gradient * gradient
            self._model.parameters -= self._rate * gradient / np.sqrt(self._squares)


def _sum_by_symbol(
    symbols: np.ndarray, rows: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Sum `rows` grouped by symbol."""
    width = rows.shape[1]
    flat_indices = (symbols[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), num_symbols * width)
        .reshape(num_symbols, width)
        .astype(rows.dtype)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 60)))
