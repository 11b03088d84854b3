"""A log-bilinear language model (Mnih and Hinton, ICML 2007), trained by noise-contrastive estimation (NCE).

A unit is a vocabulary entry: a special token, a word or a word class. The two preceding units ("near" at offset -1,
"far" at offset -2) are embedded, projected by position-specific matrices and summed to predict the target unit's
embedding. A unit's probability is proportional to its unigram probability times the exponential of its *score*: its
bias plus the dot product of its embedding with that prediction. An untrained model therefore equals the unigram
model.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Reserved unit IDs. `END` also pads the start of a text, and `RARE` learns the component shared by all word classes.
END, RARE = 0, 1

_STEP_TOKENS = 4096
_TOKENS_SHARING_NOISE = 64
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.15
_CONTEXTS_PER_PRODUCT = 256


class ModelShape(NamedTuple):
    """Model dimensions: ``units`` entries for `END`, `RARE` and individual words, then ``classes`` for all other words.

    In the far context position, individual words beyond the first ``far_units`` entries are also mapped to classes.
    """

    units: int = 4096
    far_units: int = 1024
    dimension: int = 16
    classes: int = 1024


class LogBilinear:
    """A log-bilinear model over ``len(unigram)`` units. All parameters are views of the flat ``weights`` array."""

    def __init__(
        self,
        unigram: np.ndarray,
        shape: ModelShape,
        weights: np.ndarray | None = None,
        seed: int = 0,
    ):
        n_units, dimension = len(unigram), shape.dimension
        self._unigram = unigram
        self._classes = slice(shape.units, None)
        self._far_unit = _far_unit_table(n_units, shape)
        self._far_units, self._far_column = np.unique(
            self._far_unit, return_inverse=True
        )
        self._shapes = (
            [(n_units, dimension)] * 2 + [(dimension, dimension)] * 2 + [(n_units,)]
        )
        # Allocate a new array instead of copying: ``np.add.at`` is much slower on an unpickled dtype.
        self.weights = np.zeros(sum(map(np.prod, self._shapes)), np.float32)
        self._context, self._target, self._near, self._far, self._bias = self._parts(
            self.weights
        )
        if weights is None:
            self._context[:] = np.random.default_rng(seed).normal(
                0, 0.1, self._context.shape
            )
            self._near[:] = self._far[:] = np.eye(dimension)
        else:
            self.weights[:] = weights
        self.squares = np.full_like(self.weights, 10.0)

    def train(self, units: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of Adagrad over ``units``, a concatenation of complete texts.

        Each class receives an update shared by all classes in addition to its own, so common structure is learned once.
        """
        examples = self._examples(units)[:, rng.permutation(len(units))]
        for start in range(0, len(units), _STEP_TOKENS):
            gradient = self.gradient(examples[:, start : start + _STEP_TOKENS], rng)
            for param_grad in self._by_unit(gradient):
                param_grad[RARE] += param_grad[self._classes].sum(axis=0)
            self.squares += gradient * gradient
            update = _LEARNING_RATE * gradient / np.sqrt(self.squares)
            for param_update in self._by_unit(update):
                param_update[self._classes] += param_update[RARE]
            self.weights += update

    def gradient(self, examples: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood, sampling noise from the unigram distribution.

        ``examples`` has three rows: the far, near and target units. Each group of examples shares its noise samples,
        which reduces the computation to small matrix products.
        """
        n_groups = -(-examples.shape[1] // _TOKENS_SHARING_NOISE)
        indices = np.arange(n_groups * _TOKENS_SHARING_NOISE).reshape(n_groups, -1)
        mask = indices < examples.shape[1]
        far, near, target = examples.take(indices, axis=1, mode="clip")
        noise = rng.choice(
            len(self._unigram), (n_groups, _NOISE_SAMPLES), p=self._unigram
        )

        far_emb = self._context.take(far, axis=0)
        near_emb = self._context.take(near, axis=0)
        target_emb = self._target.take(target, axis=0)
        noise_emb = self._target.take(noise, axis=0)
        predicted = near_emb @ self._near + far_emb @ self._far
        pos_grad = mask * (
            1
            - _nce_posterior(
                np.einsum("gtd,gtd->gt", predicted, target_emb) + self._bias[target]
            )
        )
        neg_grad = -(
            mask[..., None]
            * _nce_posterior(predicted @ noise_emb.mT + self._bias[noise][:, None])
        )
        predicted_grad = pos_grad[..., None] * target_emb + neg_grad @ noise_emb

        gradient = np.zeros_like(self.weights)
        context_grad, target_grad, near_grad, far_grad, bias_grad = self._parts(
            gradient
        )
        _scatter_add_rows(target_grad, target, pos_grad[..., None] * predicted)
        _scatter_add_rows(target_grad, noise, neg_grad.mT @ predicted)
        _scatter_add_rows(context_grad, near, predicted_grad @ self._near.T)
        _scatter_add_rows(context_grad, far, predicted_grad @ self._far.T)
        _scatter_add_rows(bias_grad[:, None], target, pos_grad)
        _scatter_add_rows(bias_grad[:, None], noise, neg_grad.sum(axis=1))
        near_grad[:] = (near_emb.mT @ predicted_grad).sum(axis=0)
        far_grad[:] = (far_emb.mT @ predicted_grad).sum(axis=0)
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log normalising constant for every near unit (rows) and far unit (columns).

        The exponentiated score factorises into a near term and a far term, so a matrix product gives the sums for
        all contexts.
        """
        far_exp, far_max = _scaled_exp(
            self._context[self._far_units] @ self._far @ self._target.T
        )
        log_prior = self._bias + np.log(self._unigram, dtype=np.float32)
        blocks = []
        for start in range(0, len(self._context), _CONTEXTS_PER_PRODUCT):
            predicted = (
                self._context[start : start + _CONTEXTS_PER_PRODUCT] @ self._near
            )
            near_exp, near_max = _scaled_exp(predicted @ self._target.T + log_prior)
            blocks.append(
                (np.log(near_exp @ far_exp.T) + near_max + far_max.T).astype(np.float32)
            )
        return np.concatenate(blocks)

    def log_ratios(self, units: np.ndarray, log_normalisers: np.ndarray) -> np.ndarray:
        """Return ``ln(normalised model probability / unigram probability)`` for each of ``units``."""
        examples = self._examples(units)
        ratios = np.empty(len(units))
        near_proj = self._context @ self._near
        far_proj = self._context @ self._far
        for start in range(0, len(units), _STEP_TOKENS):
            far, near, target = examples[:, start : start + _STEP_TOKENS]
            predicted = near_proj.take(near, axis=0) + far_proj.take(far, axis=0)
            scores = (
                np.einsum("td,td->t", predicted, self._target.take(target, axis=0))
                + self._bias[target]
            )
            ratios[start : start + _STEP_TOKENS] = (
                scores - log_normalisers[near, self._far_column[far]]
            )
        return ratios

    def _examples(self, units: np.ndarray) -> np.ndarray:
        padded = np.concatenate([[END, END], units])
        far = padded[:-2]
        near = padded[1:-1]
        target = padded[2:]
        return np.stack([np.where(near == END, END, self._far_unit[far]), near, target])

    def _by_unit(self, flat: np.ndarray) -> Sequence[np.ndarray]:
        context, target, _, _, bias = self._parts(flat)
        return context, target, bias

    def _parts(self, flat: np.ndarray) -> Sequence[np.ndarray]:
        ends = np.cumsum(list(map(np.prod, self._shapes)))
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, ends[:-1]), self._shapes)
        ]


def _far_unit_table(n_units: int, shape: ModelShape) -> np.ndarray:
    """Build a lookup table from each unit to the unit that represents it in the far context position."""
    table = np.arange(n_units)
    classes = table[shape.units :] if n_units > shape.units else np.array([RARE])
    words = table[shape.far_units : shape.units]
    words[:] = classes[words % len(classes)]
    return table


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that a unit came from the data rather than the noise distribution."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(_NOISE_SAMPLES))))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, accumulating duplicate rows. Flat indices make this much faster in NumPy."""
    flat_indices = rows.reshape(-1, 1) * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


def _scaled_exp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_max = logits.max(axis=1, keepdims=True)
    logits -= row_max
    return np.exp(logits, dtype=np.float64), row_max
