"""Batched forward-backward algorithm for a linear-chain conditional random field."""

import numpy as np

from tillfare.llm.blocks import lengths_to_offsets, ranges


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate each row of scores, shifted to avoid overflow and clipped so no label has zero probability."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and, if ``count_moves`` is set, the expected transition counts.

    ``emissions`` is the output of :func:`compute_potentials` for concatenated sequences of the given ``lengths``.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """
    # Pack rows in time-major order, longest sequence first, so the sequences active at a step form a contiguous slice.
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        (-lengths).argsort().argsort(), lengths
    )
    source_indices = np.empty_like(packed_indices)
    source_indices[packed_indices] = np.arange(len(packed_indices))
    steps = [
        (
            slice(prev_start, prev_start + batch_size),
            slice(curr_start, curr_start + batch_size),
        )
        for prev_start, curr_start, batch_size in zip(
            step_offsets, step_offsets[1:], batch_sizes[1:]
        )
    ]

    packed_emissions = emissions.take(source_indices, axis=0)
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(exp_transitions)
    expected_counts = np.zeros_like(exp_transitions)
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)
    for prev, curr in steps:
        alpha = forward[prev] @ exp_transitions * packed_emissions[curr]
        forward[curr] = alpha / (alpha @ ones)
    for prev, curr in reversed(steps):
        weighted_beta = packed_emissions[curr] * backward[curr]
        beta = weighted_beta @ exp_transitions.T
        backward[prev] = beta / (beta @ ones)
        if count_moves:
            expected_counts += (
                (forward[prev] / ((forward[prev] * beta) @ ones)).T
                @ weighted_beta
                * exp_transitions
            )
    forward *= backward
    return (forward / (forward @ ones)).take(packed_indices, axis=0), expected_counts
