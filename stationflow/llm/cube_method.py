"""Balanced sampling by the cube method (Deville and Tillé, 2004). This code runs on executors.

Inclusion probabilities follow an unbiased random walk along directions that preserve both the
expected number of units and their expected total size. Each step fixes one more probability
at 0 or 1, until only a few units remain for the landing phase.
"""

from itertools import product

import numpy as np

LANDING_UNITS = 8

_TOLERANCE = 1e-9


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_directions(sizes: np.ndarray) -> np.ndarray:
    """For each triple of sizes, return a direction orthogonal to it and to (1, 1, 1)."""
    directions = np.cross(sizes, np.ones(3))
    all_equal = np.ptp(sizes, axis=-1, keepdims=True) <= _TOLERANCE * (
        1 + sizes[..., -1:]
    )
    return np.where(all_equal, [0.0, -1.0, 1.0], directions)


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube, preserving its expected value."""

    def max_step(direction: np.ndarray) -> np.ndarray:
        gaps = np.where(direction > 0, 1 - probs, probs)
        limits = np.full_like(gaps, np.inf)
        return np.divide(gaps, abs(direction), out=limits, where=direction != 0).min(
            -1, keepdims=True
        )

    forward_step = max_step(directions)
    backward_step = max_step(-directions)
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    updated = probs + np.where(is_forward, forward_step, -backward_step) * directions
    return np.where(
        abs(updated - updated.round()) < _TOLERANCE, abs(updated.round()), updated
    )


def sample_oversized_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, threshold: float
) -> np.ndarray:
    """Sample units larger than ``threshold``, balancing on total size but not on unit count.

    The remaining units cannot offset such a unit on both constraints. It is drawn with its
    inclusion probability if they can offset either outcome. Otherwise it is assigned the outcome
    with the smaller error in total size.
    """
    probs = probs.copy()
    while (
        len(units := undecided_indices(probs)) > LANDING_UNITS
        and sizes[units[-1]] > threshold
    ):
        largest, others = units[-1], units[:-1]
        outcomes = np.array([0.0, 1.0])
        required = abs(outcomes - probs[largest]) * sizes[largest]
        available = abs(1 - outcomes[:, None] - probs[others]) @ sizes[others]
        both_feasible = (required <= available).all()
        outcome = int(
            rng.random() < probs[largest]
            if both_feasible
            else np.argmin(required - available)
        )
        fraction = required[outcome] / max(required[outcome], available[outcome])
        probs[others] = fraction * (1 - outcome) + (1 - fraction) * probs[others]
        probs[largest] = outcome
    return probs


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, max_undecided: int
) -> np.ndarray:
    """Fix probabilities at 0 or 1 until at most ``max_undecided`` (two or more) units remain.

    Units must be sorted by ascending size. Adjacent triples are all updated at once, so the
    remaining units span the full range of sizes.
    """
    probs = probs.copy()
    while len(units := undecided_indices(probs)) > max_undecided:
        triples = units[: len(units) // 3 * 3].reshape(-1, 3)
        probs[triples] = _random_walk_step(
            probs[triples], _null_directions(sizes[triples]), rng
        )
    return probs


def finish_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but ``LANDING_UNITS`` of a small set of units, sorted by ascending size.

    Each step balances the largest unit against all the others combined. It is therefore decided
    early, while they can still offset it, leaving only small units for the landing phase.
    """
    probs = probs.copy()
    while len(units := undecided_indices(probs)) > LANDING_UNITS:
        groups = [*np.array_split(units[:-1], 2), units[-1:]]
        variances = probs * (1 - probs)
        weights = [variances[group] / variances[group].sum() for group in groups]
        mean_sizes = np.array(
            [weight @ sizes[group] for weight, group in zip(weights, groups)]
        )
        directions = [
            coef * weight for coef, weight in zip(_null_directions(mean_sizes), weights)
        ]
        probs[units] = _random_walk_step(probs[units], np.concatenate(directions), rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional inclusion probabilities to 0 or 1.

    Among roundings within one of the expected unit count, keep those whose total size error is
    minimal or at most half the smallest unit. Sample one of them, weighted by its probability.
    """
    probs, units = probs.copy(), undecided_indices(probs)
    if len(units):
        deltas = np.array(list(product((0, 1), repeat=len(units)))) - probs[units]
        deltas = deltas[abs(deltas.sum(1)) < 1 + _TOLERANCE]
        errors = abs(deltas @ sizes[units])
        weights = (1 - abs(deltas)).prod(1) * (
            errors <= max(errors.min(), sizes[units].min() / 2)
        )
        probs[units] = (
            probs[units] + rng.choice(deltas, p=weights / weights.sum())
        ).round()
    return probs
