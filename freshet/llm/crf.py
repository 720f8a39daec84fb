"""Batched forward-backward inference for linear-chain conditional random fields."""

import numpy as np

from freshet.llm.arrays import sizes_to_offsets


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per item and the expected transition counts.

    `emissions[label, item]` and `transitions[from_label, to_label]` are log-space scores. The items
    are concatenated sequences with the given `lengths`. Messages are rescaled at every step.
    """
    potentials = np.exp(emissions - emissions.max(axis=0))
    edge_potentials = np.exp(transitions)
    starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    max_length = lengths.max(initial=0)
    step_indices = [
        starts[: np.count_nonzero(lengths > step)] + step for step in range(max_length)
    ]
    step_potentials = [potentials.take(indices, axis=1) for indices in step_indices]

    alphas: list[np.ndarray] = []
    for message in step_potentials:
        if alphas:
            message = message * (edge_potentials.T @ alphas[-1][:, : message.shape[1]])
        alphas.append(message / message.sum(axis=0))

    marginals = np.empty_like(potentials)
    expected_counts = np.zeros_like(edge_potentials)
    next_message = potentials[:, :0]
    for indices, potential, alpha in zip(
        step_indices[::-1], step_potentials[::-1], alphas[::-1], strict=True
    ):
        num_continuing = next_message.shape[1]
        beta = np.ones_like(potential)
        beta[:, :num_continuing] = edge_potentials @ next_message
        joint = alpha * beta
        total = joint.sum(axis=0)
        marginals[:, indices] = joint / total
        expected_counts += edge_potentials * (
            (alpha / total)[:, :num_continuing] @ next_message.T
        )
        next_message = potential * beta
        next_message /= next_message.sum(axis=0)
    return marginals, expected_counts
