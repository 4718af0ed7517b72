"""A small BFGS minimiser for likelihood fits whose value and gradient are
Spark aggregates.  Only the few parameters live on the Spark driver; each
iteration is one distributed job that evaluates a whole line search at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

STEPS = [2.0 ** -k for k in range(12)]


class FitDidNotConverge(RuntimeError):
    """Raised instead of returning parameters that are not a minimiser."""


def minimize_bfgs(fun: Callable[[list[np.ndarray]], list[tuple[float, np.ndarray]]], x0: np.ndarray,
                  gtol: float = 1e-9, max_iter: int = 400, label: str = "fit") -> tuple[np.ndarray, float]:
    """BFGS with an Armijo line search over a fixed ladder of step sizes.

    ``fun`` evaluates a batch of points and returns (value, gradient) for
    each; the whole ladder of one line search is a single batch.
    """
    x = np.asarray(x0, dtype=float)
    f, g = fun([x])[0]
    if not np.isfinite(f):
        raise FitDidNotConverge(f"{label}: objective is not finite at the start point")
    n = x.size
    H = np.eye(n)
    for _ in range(max_iter):
        if np.max(np.abs(g)) < gtol:
            return x, f
        d = -H @ g
        if g @ d >= 0:
            H = np.eye(n)
            d = -g
        scale = min(1.0, 5.0 / max(np.max(np.abs(d)), 1e-300))
        candidates = [x + scale * s * d for s in STEPS]
        results = fun(candidates)
        chosen = None
        for s, cand, (f_new, g_new) in zip(STEPS, candidates, results):
            if np.isfinite(f_new) and f_new <= f + 1e-4 * scale * s * (g @ d):
                chosen = (cand, f_new, g_new)
                break
        if chosen is None:
            if np.max(np.abs(g)) < 1e-6:
                return x, f
            H = np.eye(n)
            continue
        x_new, f_new, g_new = chosen
        s_vec, y = x_new - x, g_new - g
        sy = s_vec @ y
        if sy > 1e-14:
            rho = 1.0 / sy
            eye = np.eye(n)
            H = (eye - rho * np.outer(s_vec, y)) @ H @ (eye - rho * np.outer(y, s_vec)) + rho * np.outer(s_vec, s_vec)
        converged = abs(f - f_new) <= 1e-15 * max(1.0, abs(f)) and np.max(np.abs(g_new)) < 1e-6
        x, f, g = x_new, f_new, g_new
        if converged:
            return x, f
    raise FitDidNotConverge(f"{label}: no convergence after {max_iter} iterations")
