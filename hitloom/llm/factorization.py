"""A second-order factorization machine over binary features (Rendle, 2010).

The logit is the sum of a bias, a weight for each active feature, and the dot product of the factor
vectors of each pair of active features. The pairwise term is computed in linear time, as half the
difference between the squared sum of the vectors and the sum of their squares.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 512
_INIT_SCALE = 0.05
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. With ``factors=0``, the model reduces to logistic regression.

    Each feature's weight and the L2 norm of its vector are penalized by ``sparsity / sqrt(n_rows)``.
    This shrinks irrelevant features to zero, so that the many terms of a long text do not
    accumulate noise. Each step masks a ``dropout`` fraction of the features, so that the model
    learns to predict from a few informative ones.
    """

    factors: int = 8
    steps: int = 800
    rate: float = 0.05
    sparsity: float = 0.03
    dropout: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray  # 1 x 1
    weights: np.ndarray  # features x 1
    vectors: np.ndarray  # features x factors

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Minimize the regularized log loss using proximal Adam, with one step size per feature."""
        n_rows, n_features = features.shape
        rng = np.random.default_rng(config.seed)
        model = cls(
            bias=np.full(
                (1, 1), np.log((labels.sum() + 1) / (n_rows - labels.sum() + 2))
            ),
            weights=np.zeros((n_features, 1)),
            vectors=rng.normal(0, _INIT_SCALE, (n_features, config.factors)),
        )
        if not n_rows:
            return model

        optimizers = list(
            map(_ProximalAdam, (model.bias, model.weights, model.vectors))
        )
        for step in range(config.steps):
            progress = step / config.steps
            # Warm up the penalty, because vectors that shrink to zero never recover.
            penalty = config.sparsity / np.sqrt(n_rows) * min(1, 4 * progress)
            learning_rate = config.rate * min(1, 4 * (1 - progress))
            batch = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
            masked_features = features[batch] & (
                rng.random((len(batch), n_features)) >= config.dropout
            )
            gradients = model._gradients(masked_features.astype(float), labels[batch])
            for optimizer, gradient, penalty_scale in zip(
                optimizers, gradients, (0, 1, 1)
            ):
                optimizer.update(gradient, learning_rate, penalty_scale * penalty)
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        batches = np.array_split(features, len(features) // _BATCH_ROWS + 1)
        return np.concatenate(
            [self._forward(batch.astype(float))[0][:, 0] for batch in batches]
        )

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = features @ self.vectors
        linear_coefs = (
            self.weights - np.square(self.vectors).sum(axis=1, keepdims=True) / 2
        )
        logits = (
            self.bias
            + features @ linear_coefs
            + np.square(factor_sums).sum(axis=1, keepdims=True) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        probabilities, factor_sums = self._forward(features)
        errors = (probabilities - labels[:, None]) / len(labels)
        grad_weights = features.T @ errors
        grad_vectors = features.T @ (errors * factor_sums) - grad_weights * self.vectors
        return errors.sum(keepdims=True), grad_weights, grad_vectors


class _ProximalAdam:
    """Updates a matrix in place with Adam, then soft-thresholds each row's norm (group lasso)."""

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros((len(values), 1))

    def update(
        self, gradient: np.ndarray, learning_rate: float, penalty: float
    ) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        squared_norms = np.square(gradient).sum(axis=1, keepdims=True)
        self._square += (1 - _SQUARE_MOMENTUM) * (squared_norms - self._square)
        rms = np.sqrt(self._square / (1 - _SQUARE_MOMENTUM**self._steps))
        step_size = learning_rate / (rms + penalty + 1e-8)

        self._values -= step_size * self._mean / (1 - _MOMENTUM**self._steps)
        row_norms = np.linalg.norm(self._values, axis=1, keepdims=True)
        self._values *= np.maximum(1 - step_size * penalty / (row_norms + 1e-12), 0)
