"""The cube method of balanced sampling for one block of units, balanced on word and document counts.

A sample is a vertex of the unit cube, and the inclusion probabilities are a point inside it. The flight phase
is a random walk from that point towards a vertex, within the subspace that preserves both totals. The
landing phase rounds the few probabilities that are still fractional.
"""

import numpy as np

# Maximum number of units left for the landing phase, which evaluates all 2 ** LANDING_UNITS roundings.
LANDING_UNITS = 16

# Landing cost of an error of one document, as a fraction of the mean document's word count.
_DOCUMENT_WEIGHT = 0.05
_ROUNDING_TOLERANCE = 1e-9


def _null_space_direction(a: int, b: int, c: int) -> tuple[int, int, int]:
    """Return a direction that preserves both totals for three units of these sizes: (1, 1, 1) x (a, b, c)."""
    return (1, -1, 0) if a == b == c else (c - b, a - c, b - a)


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most LANDING_UNITS remain fractional.

    Preserves their sum, their size-weighted sum and the expected value of each. The largest units
    are deferred to the landing phase, since no other units could compensate for rounding one of them.
    """
    undecided = rng.permutation(
        np.flatnonzero((probabilities > 0) & (probabilities < 1))
    )
    largest = np.argsort(sizes[undecided], kind="stable")[-(LANDING_UNITS // 2) :]
    pending = [*undecided[largest].tolist(), *np.delete(undecided, largest).tolist()]
    unit_probs, unit_sizes, active = probabilities.tolist(), sizes.tolist(), []
    while len(pending) + len(active) > LANDING_UNITS:
        while len(active) < 3:
            active.append(pending.pop())
        direction = [
            (unit, delta)
            for unit, delta in zip(
                active, _null_space_direction(*(unit_sizes[u] for u in active))
            )
            if delta
        ]
        max_forward = min(
            ((delta > 0) - unit_probs[unit]) / delta for unit, delta in direction
        )
        max_backward = min(
            (unit_probs[unit] - (delta < 0)) / delta for unit, delta in direction
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, delta in direction:
            updated = unit_probs[unit] + step * delta
            unit_probs[unit] = (
                updated
                if _ROUNDING_TOLERANCE < updated < 1 - _ROUNDING_TOLERANCE
                else float(round(updated))
            )
        active = [unit for unit in active if 0 < unit_probs[unit] < 1]
    return np.array(unit_probs)


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities to minimize the error in both totals, breaking ties randomly."""
    undecided = rng.permutation(
        np.flatnonzero((probabilities > 0) & (probabilities < 1))
    )
    if not len(undecided):
        return probabilities
    word_errors, doc_errors = np.zeros(1), np.zeros(1)
    for prob, size in zip(probabilities[undecided], sizes[undecided]):
        word_errors = np.concatenate(
            [word_errors - prob * size, word_errors + (1 - prob) * size]
        )
        doc_errors = np.concatenate([doc_errors - prob, doc_errors + 1 - prob])
    best_mask = np.argmin(
        np.hypot(
            word_errors / max(sizes[undecided].mean(), 1), _DOCUMENT_WEIGHT * doc_errors
        )
    )
    rounded = probabilities.copy()
    rounded[undecided] = best_mask >> np.arange(len(undecided)) & 1
    return rounded
