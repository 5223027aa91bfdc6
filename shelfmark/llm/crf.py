"""A linear-chain conditional random field with batched training and decoding.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). Sequences are
concatenated and delimited by ``starts`` and ``lengths``. ``emissions`` has one row of label scores
per token. ``transitions[a, b]`` scores label b after label a, and label 0 is the initial state.
"""

import numpy as np

from shelfmark.llm.arrays import iter_timestep_indices, concat_ranges

# Score assigned to disallowed transitions.
FORBIDDEN = -1e4
# Maximum parallel decoding cursors per sequence, and the minimum stride between them in tokens.
MAX_WALKERS, MIN_STRIDE = 128, 128


def viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path, breaking ties by lower label.

    Long sequences are decoded by parallel cursors, each treating its offset as the sequence start.
    A cursor continues into the next segment and overwrites its scores until they match the stored
    ones. All later scores are then already correct, so the result equals a sequential pass.
    """
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    strides = np.maximum(-(-lengths // MAX_WALKERS), MIN_STRIDE)
    n_cursors = -(-lengths // strides)
    offsets = concat_ranges(np.zeros_like(n_cursors), n_cursors) * np.repeat(
        strides, n_cursors
    )
    is_boundary = np.zeros(len(emissions) + 1, bool)
    is_boundary[starts] = is_boundary[starts + lengths] = True

    scores = np.full_like(emissions, np.nan)
    cursors = np.repeat(starts, n_cursors) + offsets
    best_incoming = transitions[0][:, None]
    while len(cursors):
        score = best_incoming + emissions[cursors].T
        score -= score[
            0
        ]  # Only relative scores matter, so normalise to preserve precision.
        is_active = (score != scores[cursors].T).any(axis=0) & ~is_boundary[cursors + 1]
        scores[cursors] = score.T
        cursors = cursors[is_active] + 1
        score = score.compress(is_active, axis=1)
        best_incoming = (score[:, None, :] + transitions[:, :, None]).max(axis=0)

    labels = np.full(len(emissions), -1)
    cursors = np.repeat(starts + lengths - 1, n_cursors) - offsets
    outgoing = 0
    while len(cursors):
        label = (scores[cursors] + outgoing).argmax(axis=1)
        is_active = (label != labels[cursors]) & ~is_boundary[cursors]
        labels[cursors] = label
        cursors = cursors[is_active] - 1
        outgoing = transitions.T[label[is_active]]
    return labels


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    timesteps = list(iter_timestep_indices(starts, lengths))
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for t, positions in enumerate(timesteps):
        incoming = forward[positions - 1] @ exp_transitions if t else exp_transitions[0]
        forward[positions] = _normalise_rows(incoming * exp_emissions[positions])

    counts = np.zeros_like(exp_transitions)
    for positions in reversed(timesteps[1:]):
        prev_alpha = forward[positions - 1]
        weighted_beta = exp_emissions[positions] * backward[positions]
        backward[positions - 1] = _normalise_rows(
            prev_beta := weighted_beta @ exp_transitions.T
        )
        counts += (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
            * exp_transitions
        )
    marginals = _normalise_rows(forward * backward)
    counts[0] += marginals[starts[lengths > 0]].sum(axis=0)
    return marginals, counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    allowed: np.ndarray,
    iterations: int = 60,
    l2: float = 0.3,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by maximising L2-regularised likelihood with AdaGrad.

    ``features`` has one row of feature ids per token; ``allowed`` is a mask of valid transitions.
    """
    n_labels = len(allowed)
    n_features = features.max(initial=-1) + 1
    prev_labels = np.roll(labels, 1)
    prev_labels[starts[lengths > 0]] = 0
    observed = np.zeros((n_labels, n_labels))
    np.add.at(observed, (prev_labels, labels), 1)

    parameters = np.zeros((n_features + n_labels, n_labels))
    weights = parameters[:n_features]
    transitions = parameters[n_features:]
    transitions[~allowed] = FORBIDDEN
    squared_grad_sum = np.full_like(parameters, 1e-8)
    for _ in range(iterations):
        emissions = sum((weights[column] for column in features.T), np.zeros(n_labels))
        errors, expected = forward_backward(emissions, transitions, starts, lengths)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = l2 * parameters
        for label, error in enumerate(errors.T):
            feature_errors = np.repeat(error, features.shape[1])
            gradient[:n_features, label] += np.bincount(
                features.ravel(), feature_errors, n_features
            )
        gradient[n_features:] = (gradient[n_features:] + expected - observed) * allowed
        squared_grad_sum += gradient**2
        parameters -= 0.7 * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
