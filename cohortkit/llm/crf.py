"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_LINK_TYPES = 2


class ChainFeatures(NamedTuple):
    """Each item's feature names and the type (0 or 1) of its link to the previous item."""

    features: Sequence[Sequence[str]]
    links: Sequence[int]


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for label 1, and scores indexed as ``transitions[link][prev_label][label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, chain: ChainFeatures) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties go to label 0."""
        scores, backpointers = (0.0, -np.inf), []
        for feature_names, link_type in zip(*chain):
            transition = self.transitions[link_type]
            best_prev = [
                int(scores[1] + transition[1][label] > scores[0] + transition[0][label])
                for label in (0, 1)
            ]
            path_scores = [
                scores[best_prev[label]] + transition[best_prev[label]][label]
                for label in (0, 1)
            ]
            scores = path_scores[0], path_scores[1] + sum(
                self.weights.get(name, 0.0) for name in feature_names
            )
            backpointers.append(best_prev)
        labels = [int(scores[1] > scores[0])]
        for best_prev in reversed(backpointers):
            labels.append(best_prev[labels[-1]])
        return labels[-2::-1]


def _pairwise_marginals(
    potentials: np.ndarray, timesteps: list[np.ndarray]
) -> np.ndarray:
    """Compute each item's (previous label, label) marginals with the forward-backward algorithm.

    ``timesteps[t]`` indexes the items at position ``t`` of their chains. Chains start from label 0.
    """
    alpha = np.tile([1.0, 0.0], (len(potentials), 1))
    for items in timesteps[1:]:
        forward = np.einsum("na,nab->nb", alpha[items - 1], potentials[items - 1])
        alpha[items] = forward / forward.sum(axis=1, keepdims=True)
    beta = np.ones((len(potentials), 2))
    for items in reversed(timesteps[1:]):
        backward = np.einsum("nab,nb->na", potentials[items], beta[items])
        beta[items - 1] = backward / backward.sum(axis=1, keepdims=True)
    joint = alpha[:, :, None] * potentials * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def fit_crf(
    chains: Sequence[ChainFeatures],
    labels: Sequence[Sequence[int]],
    num_iterations: int = 150,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood with ``num_iterations`` Adam steps."""
    items = [names for chain in chains for names in chain.features]
    if not items:
        raise ValueError("There are no labelled items to learn from")
    feature_names = sorted({name for item in items for name in item})
    name_to_id = {name: index for index, name in enumerate(feature_names)}
    feature_ids = np.array([name_to_id[name] for item in items for name in item])
    item_ids = np.repeat(np.arange(len(items)), list(map(len, items)))
    link_types = np.array([link_type for chain in chains for link_type in chain.links])
    positions = np.array(
        [n for chain_labels in labels for n in range(len(chain_labels))]
    )
    timesteps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )
    targets = np.array([label for chain_labels in labels for label in chain_labels])
    observed = np.zeros((len(items), 2, 2))
    observed[
        np.arange(len(items)), np.where(positions > 0, np.roll(targets, 1), 0), targets
    ] = 1

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_names) + 4 * _NUM_LINK_TYPES)
    )
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(-1, 2, 2)
    for step in range(1, num_iterations + 1):
        scores = transitions[link_types]
        scores[:, :, 1] += np.bincount(item_ids, weights[feature_ids], len(items))[
            :, None
        ]
        residuals = _pairwise_marginals(np.exp(scores), timesteps) - observed
        weight_grad = np.bincount(feature_ids, residuals[:, :, 1].sum(axis=1)[item_ids])
        transition_grad = [
            residuals[link_types == link_type].sum(axis=0)
            for link_type in range(_NUM_LINK_TYPES)
        ]
        gradient = np.append(weight_grad, transition_grad) + l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * (1 - step / (num_iterations + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return LinearChainCRF(
        dict(zip(feature_names, weights.tolist())), transitions.tolist()
    )
