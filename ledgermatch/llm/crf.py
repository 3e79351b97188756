"""Batched forward-backward algorithm for a linear-chain conditional random field.

Sequences are concatenated into arrays of shape ``(n_labels, n_words)``. Message passing is vectorized across blocks of
``BLOCK`` words. Each block's final message initializes the next block, and passes repeat until these boundary messages
converge, usually after two passes. The result matches a sequential pass regardless of sequence length.
"""

import numpy as np

BLOCK = 96


def forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per word and the expected transition counts per label pair.

    ``potentials`` and ``transitions`` are exponentiated scores, and ``is_start`` marks the first word of each sequence.
    """
    forward = _compute_messages(potentials, is_start, transitions.T) * potentials
    backward = _compute_messages(
        potentials[:, ::-1], np.roll(is_start, -1)[::-1], transitions
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)
    prefix_scores = forward[:, :-1]
    suffix_scores = (potentials * backward)[:, 1:]
    weights = ~is_start[1:] / (prefix_scores * (transitions @ suffix_scores)).sum(
        axis=0
    )
    return marginals, transitions * ((prefix_scores * weights) @ suffix_scores.T)


def _compute_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's label probabilities conditioned only on the preceding words."""
    n_labels, n_words = potentials.shape
    padding = -n_words % BLOCK
    n_blocks = -(-n_words // BLOCK)
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    blocks = np.ascontiguousarray(
        padded.reshape(n_labels, n_blocks, BLOCK).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(n_blocks, BLOCK)
        .T.copy()
    )
    messages = np.empty_like(blocks)
    boundary_messages = np.full((n_labels, n_blocks), 1 / n_labels, potentials.dtype)
    for _ in range(n_blocks):
        message = boundary_messages.copy()
        for step in range(BLOCK):
            message[:, reset_mask[step]] = 1 / n_labels
            messages[step] = message
            message = transitions @ (message * blocks[step])
            message /= message.sum(axis=0)
        if np.allclose(boundary_messages[:, 1:], message[:, :-1], rtol=1e-5, atol=0):
            break
        boundary_messages[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, n_blocks * BLOCK)[:, :n_words]
