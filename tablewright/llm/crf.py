"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm import arrays
from tablewright.llm.optimize import minimise_with_adam


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF whose ``weights`` give each feature's score for the label True.

    ``transitions[edge_type][previous][current]`` scores a pair of adjacent labels, given the
    boolean type of the edge between their items.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edge_types: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to False."""
        false_score, true_score, backpointers = 0.0, 0.0, []
        for position, (item_features, edge_type) in enumerate(
            zip(features, edge_types)
        ):
            if position:
                from_false, from_true = self.transitions[edge_type]
                path_scores = [
                    (false_score + from_false[label], true_score + from_true[label])
                    for label in (0, 1)
                ]
                backpointers.append(
                    [via_true > via_false for via_false, via_true in path_scores]
                )
                false_score, true_score = map(max, path_scores)
            true_score += sum(map(self.weights.get, item_features, repeat(0.0)))
        labels = [true_score > false_score] if features else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: pa.Table, steps: int = 80, l2_penalty: float = 0.5
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood.

    Each row of ``sequences`` holds lists of ``features``, ``joints`` (edge types) and ``labels``.
    """
    lengths = pc.list_value_length(sequences["labels"]).to_numpy()
    labels = pc.list_flatten(sequences["labels"]).to_numpy().astype(int)
    edge_types = pc.list_flatten(sequences["joints"]).to_numpy().astype(int)
    feature_lists = pc.list_flatten(sequences["features"]).combine_chunks()
    names, feature_ids, counts = arrays.Tokens.of(
        feature_lists.flatten(), feature_lists.value_lengths().to_numpy()
    )
    item_ids = arrays.lengths_to_segment_ids(counts)
    positions = arrays.concat_ranges(0, lengths)
    order = np.argsort(positions, kind="stable")
    timestep_indices = [
        order[begin:end] for begin, end in pairwise(np.cumsum(np.bincount(positions)))
    ]
    non_initial = np.flatnonzero(positions)
    observed = np.zeros((2, 2, 2))
    np.add.at(
        observed,
        (edge_types[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )
    weights = np.zeros(len(names))
    transitions = np.zeros((2, 2, 2))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.bincount(item_ids, weights[feature_ids], len(labels))
        unary_probs, pair_probs = compute_marginals(
            scores, transitions[edge_types], timestep_indices
        )
        expected = np.stack(
            [
                pair_probs[non_initial[edge_types[non_initial] == kind]].sum(axis=0)
                for kind in (0, 1)
            ]
        )
        weight_gradient = np.bincount(
            feature_ids, (unary_probs - labels)[item_ids], len(names)
        )
        return [
            weight_gradient + l2_penalty * weights,
            expected - observed + l2_penalty * transitions,
        ]

    minimise_with_adam([weights, transitions], compute_gradients, steps, rate=0.3)
    return LinearChainCRF(
        dict(zip(arrays.as_list(names), weights.tolist())), transitions.tolist()
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, timestep_indices: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's probability of True and its pairwise marginals with the previous item.

    Uses the forward-backward algorithm, rescaled at every step. Sequences are concatenated and
    processed as a batch: ``timestep_indices`` lists all second items, all third items and so on.
    """

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)

    emissions = np.exp(np.outer(np.clip(scores, -60, 60), [-0.5, 0.5]))
    edge_potentials = np.exp(transitions)
    forward = normalise(emissions)
    backward = np.ones_like(emissions)
    for idx in timestep_indices:
        forward[idx] = normalise(
            np.einsum("ni,nij->nj", forward[idx - 1], edge_potentials[idx])
            * emissions[idx]
        )
    for idx in reversed(timestep_indices):
        backward[idx - 1] = normalise(
            np.einsum(
                "nij,nj->ni", edge_potentials[idx], emissions[idx] * backward[idx]
            )
        )
    pair_scores = (
        np.roll(forward, 1, axis=0)[:, :, None]
        * edge_potentials
        * (emissions * backward)[:, None, :]
    )
    return normalise(forward * backward)[:, 1], normalise(pair_scores)
