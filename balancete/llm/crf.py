"""A binary linear-chain conditional random field (CRF), vectorized over batches of chains.

The emission score of label 1 is the sum of a position's feature weights; that of label 0 is zero.
The transition score of two adjacent labels depends on the type of edge between their positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# The feature names of a position and the type of its incoming edge.
Position = tuple[Sequence[str], int]
Chain = Sequence[Position]


@dataclass(frozen=True)
class ChainBatch:
    """Chains concatenated into flat arrays. `steps[t]` lists the positions at time step `t`."""

    feature_ids: np.ndarray
    feature_positions: np.ndarray
    edges: np.ndarray
    steps: Sequence[np.ndarray]

    @classmethod
    def of(cls, chains: Sequence[Chain], index: Mapping[str, int]) -> ChainBatch:
        """Build a batch, encoding features with `index` and dropping unknown ones."""
        positions = [position for chain in chains for position in chain]
        ids = [
            [index[name] for name in names if name in index] for names, _ in positions
        ]
        step_ids = np.array(
            [step for chain in chains for step in range(len(chain))], np.intp
        )
        return cls(
            np.array(
                [feature_id for feature_ids in ids for feature_id in feature_ids],
                np.intp,
            ),
            np.repeat(np.arange(len(ids)), [len(feature_ids) for feature_ids in ids]),
            np.array([edge for _, edge in positions], np.intp),
            np.split(
                np.argsort(step_ids, kind="stable"),
                np.cumsum(np.bincount(step_ids))[:-1],
            ),
        )


@dataclass(frozen=True)
class Crf:
    """A CRF model. `transitions[edge, previous, current]` scores two adjacent labels."""

    index: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def _scores(self, batch: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        emissions = np.zeros((len(batch.edges), 2))
        weights = self.weights[batch.feature_ids]
        emissions[:, 1] = np.bincount(batch.feature_positions, weights, len(emissions))
        return emissions, self.transitions[batch.edges] + emissions[:, None, :]

    def decode(self, batch: ChainBatch) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        best_scores, pair_scores = self._scores(batch)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for idx in batch.steps[1:]:
            scores = best_scores[idx - 1, :, None] + pair_scores[idx]
            best_scores[idx], backpointers[idx] = scores.max(axis=1), scores.argmax(
                axis=1
            )
        labels = best_scores.argmax(axis=1)
        for idx in batch.steps[:0:-1]:
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def marginals(self, batch: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute marginals with the forward-backward algorithm.

        For each position, return the probability of label 1 and of each label pair ending there.
        """
        forward, pair_scores = self._scores(batch)
        backward = np.zeros(forward.shape)
        joint = np.full(pair_scores.shape, -np.inf)
        for idx in batch.steps[1:]:
            joint[idx] = forward[idx - 1, :, None] + pair_scores[idx]
            forward[idx] = np.logaddexp(joint[idx, 0], joint[idx, 1])
        for idx in batch.steps[:0:-1]:
            suffix_scores = pair_scores[idx] + backward[idx, None, :]
            backward[idx - 1] = np.logaddexp(
                suffix_scores[..., 0], suffix_scores[..., 1]
            )
        unary = forward + backward
        log_z = np.logaddexp(unary[:, 0], unary[:, 1])
        return np.exp(unary[:, 1] - log_z), np.exp(
            joint + (backward.T - log_z).T[:, None, :]
        )


def fit_crf(
    chains: Sequence[Chain],
    labels: np.ndarray,
    num_edge_types: int,
    l2: float = 1.0,
    iterations: int = 80,
    min_chains: int = 2,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Adam.

    `labels` holds the concatenated labels of all chains. Features that occur in fewer than
    `min_chains` chains are dropped to avoid overfitting.
    """
    counts = Counter(
        name for chain in chains for name in {n for names, _ in chain for n in names}
    )
    names = sorted(name for name, count in counts.items() if count >= min_chains)
    index = {name: feature_id for feature_id, name in enumerate(names)}
    batch = ChainBatch.of(chains, index)
    parameters = np.zeros(len(index) + num_edge_types * 4)
    model = Crf(
        index, parameters[: len(index)], parameters[len(index) :].reshape(-1, 2, 2)
    )

    observed = np.zeros((len(labels), 2, 2))
    for idx in batch.steps[1:]:
        observed[idx, labels[idx - 1], labels[idx]] = 1
    transition_ids = (len(index) + batch.edges[:, None] * 4 + np.arange(4)).ravel()
    parameter_ids = np.append(batch.feature_ids, transition_ids)

    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, iterations + 1):
        unary, pairwise = model.marginals(batch)
        errors = np.append(
            (unary - labels)[batch.feature_positions], pairwise - observed
        )
        gradient = np.bincount(parameter_ids, errors, len(parameters)) + l2 * parameters
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (iterations + 1))
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
    return model
