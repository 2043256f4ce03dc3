"""Fitting logistic regressions to the exact minimum of their regularised cost.

    J(w) = sum over documents of [ln(1 + e^z) - y z] + l2 * |w|^2

J is strongly convex, so its minimum is unique. It is found by L-BFGS, whose steps are scaled by
each weight's own curvature, as word frequencies differ by orders of magnitude. The vectors have
the length of the dictionary and stay on the driver; all work on documents is in distributed
passes. Several fits, such as those of a cross-validation, run side by side and share each pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from caselens.operators.examples import Chosen, Terms, data_terms, everyone, held_arrays

#: A fit ends when its gradient is at most this times l2. Every weight is then within half of that of the minimum's.
TOLERANCE = 1e-5
MEMORY, MOST_PASSES = 60, 2000
#: Curvature only scales the steps and changes slowly, so that one pass in so many sums it up.
CURVED_EVERY = 5


class NotAtMinimumError(RuntimeError):
    """A fit ended before it reached the minimum."""


@dataclass(frozen=True)
class Fit:
    """What to fit: the penalty, the documents to use, and where to start (default: at zero)."""
    l2: float
    chosen: Chosen = everyone
    start: np.ndarray | None = None


@dataclass
class Minimum:
    weights: np.ndarray
    cost: float
    terms: Terms
    passes: int


def search(fit: Fit, k: int) -> Generator[np.ndarray, Terms, Minimum]:
    """Yield the weights to evaluate next, take their sums, and return the minimum.

    The first sums must have the curvature; later ones without it leave the last one in use.
    """
    passes, curvature = 0, np.zeros(k)

    def evaluated(w: np.ndarray, terms: Terms) -> tuple[float, np.ndarray, np.ndarray]:
        nonlocal curvature
        curvature = curvature if terms.curvature is None else terms.curvature
        return terms.loss + fit.l2 * float(w @ w), terms.gradient + 2 * fit.l2 * w, 1 / (curvature + 2 * fit.l2)

    w = np.zeros(k) if fit.start is None else fit.start.astype(float)
    terms = yield w
    cost, gradient, scale = evaluated(w, terms)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=MEMORY)
    while np.linalg.norm(gradient) > TOLERANCE * fit.l2:
        direction, parts = -gradient, []
        for s, y in reversed(steps):
            part = (s @ direction) / (s @ y)
            direction = direction - part * y
            parts.append(part)
        s, y = steps[-1] if steps else (gradient, gradient)
        direction = direction * scale * ((s @ y) / (y @ (scale * y)) if steps else 1.0)
        for (s, y), part in zip(steps, reversed(parts)):
            direction = direction + s * (part - (y @ direction) / (s @ y))
        slope, length = float(gradient @ direction), 1.0
        while True:
            passes += 1
            if passes > MOST_PASSES or length < 1e-10:
                raise NotAtMinimumError(f"gradient norm {np.linalg.norm(gradient):g} after {passes} passes, l2 {fit.l2:g}")
            new = w + length * direction
            terms = yield new
            new_cost, new_gradient, scale = evaluated(new, terms)
            # Near the minimum costs differ by less than rounding, which the last term allows for.
            if new_cost <= cost + 1e-4 * length * slope + 1e-12 * abs(cost):
                break
            length /= 2
        steps.append((new - w, new_gradient - gradient))
        w, cost, gradient = new, new_cost, new_gradient
    return Minimum(w, cost, replace(terms, curvature=curvature), passes + 1)


def minimise(examples: DataFrame, k: int, fits: Sequence[Fit]) -> list[Minimum]:
    """The minimum of each fit over packed ``examples`` with a dictionary of ``k`` words."""
    searches = {i: search(fit, k) for i, fit in enumerate(fits)}
    wanted = {i: next(s) for i, s in searches.items()}
    found: dict[int, Minimum] = {}
    passes = 0
    several = [fit.chosen for fit in fits] if any(fit.chosen is not everyone for fit in fits) else []
    with held_arrays(examples, several) as arrays:
        while wanted:
            running = list(wanted)
            sums = data_terms(arrays, [wanted[i] for i in running], [fits[i].chosen for i in running],
                              curved=passes % CURVED_EVERY == 0)
            passes += 1
            for i, terms in zip(running, sums):
                try:
                    wanted[i] = searches[i].send(terms)
                except StopIteration as end:
                    found[i] = end.value
                    del wanted[i]
    return [found[i] for i in range(len(fits))]
