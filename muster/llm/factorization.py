"""A second-order factorization machine (Rendle, 2010) on sparse rows, with logistic loss."""

from dataclasses import dataclass

import numpy as np

from muster.llm.words import sizes_to_offsets

_BATCH = 256
# L2 penalties on the summed loss. Pairs outnumber features, so they need stronger regularization.
_WEIGHT_PENALTY = 0.002
_FACTOR_PENALTY = 0.02


@dataclass(frozen=True)
class SparseRows:
    """Rows in CSR layout: row ``i`` has the features ``indices[bounds[i]:bounds[i + 1]]``."""

    indices: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_ids + 1] - self.bounds[row_ids]
        bounds = sizes_to_offsets(sizes)
        entries = np.arange(bounds[-1]) + np.repeat(
            self.bounds[row_ids] - bounds[:-1], sizes
        )
        return SparseRows(self.indices[entries], bounds)


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, linear terms and factorized pairwise interactions.

    Attributes:
        values: the value each feature takes when it is present in a row.
        parameters: one column per feature, holding its weight followed by its latent factors, plus
            a final column whose first element is the bias.
    """

    values: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, values: np.ndarray, num_factors: int, bias: float
    ) -> "FactorizationMachine":
        parameters = np.zeros((1 + num_factors, len(values) + 1))
        parameters[1:, :-1] = np.random.default_rng(0).normal(
            0, 0.05, (num_factors, len(values))
        )
        parameters[0, -1] = bias
        return cls(values, parameters)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        probabilities, sums, terms = self._forward(rows)
        errors = (probabilities - labels) / len(rows)
        row_ids = rows.owners()
        entry_grads = sums.take(row_ids, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= errors[row_ids] * self.values[rows.indices]
        gradient = _sum_by_key(rows.indices, entry_grads, self.parameters.shape[1])
        gradient[0, -1] = errors.sum()
        return gradient

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        steps: int,
        learning_rate: float,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Return a copy trained with mini-batch Adam, decaying ``learning_rate`` linearly to 0."""
        model = FactorizationMachine(self.values, self.parameters.copy())
        parameters = model.parameters
        rng = np.random.default_rng(seed)
        penalties = np.full_like(parameters, _FACTOR_PENALTY)
        penalties[0], penalties[:, -1] = _WEIGHT_PENALTY, 0
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            batch = rng.choice(len(rows), min(_BATCH, len(rows)), replace=False)
            gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += penalties * parameters / len(rows)
            moment1 += (gradient - moment1) / min(step, 10)
            moment2 += (gradient**2 - moment2) / min(step, 100)
            parameters -= (
                learning_rate
                * (1 - step / (steps + 1))
                * moment1
                / (np.sqrt(moment2) + 1e-9)
            )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning probabilities, per-row sums and per-entry terms.

        Pairwise interactions take linear time using the squared sum minus the sum of squares.
        """
        row_ids = rows.owners()
        terms = self.parameters.take(rows.indices, axis=1) * self.values[rows.indices]
        sums = _sum_by_key(row_ids, terms, len(rows))
        squares = np.bincount(row_ids, (terms[1:] ** 2).sum(axis=0), len(rows))
        log_odds = (
            self.parameters[0, -1]
            + sums[0]
            + ((sums[1:] ** 2).sum(axis=0) - squares) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, sums, terms


def _sum_by_key(keys: np.ndarray, matrix: np.ndarray, num_keys: int) -> np.ndarray:
    """Sum the columns of ``matrix`` that share a key."""
    return np.array([np.bincount(keys, row, num_keys) for row in matrix], float)
