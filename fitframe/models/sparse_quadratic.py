"""Solver for the small L1-penalized quadratic problems in the lasso and in each sparse logistic regression step."""

from __future__ import annotations

import numpy as np

_MOVES_PER_VARIABLE = 20


def minimize_sparse_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    penalties: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Minimize ``x @ hessian @ x / 2 - linear_term @ x + penalties @ |x|`` for a positive definite ``hessian``.

    This is an active-set method (Lee, Battle, Raina and Ng 2006): solve for the non-zero variables with their signs
    fixed and stop at the first zero crossing. If there is none, activate the variable with the largest KKT violation.
    Unlike coordinate descent it is not slowed by correlated features, and inactive variables are exactly 0.
    """
    x = start.astype(float)
    if not len(x):
        return x
    tolerance = 1e-9 * penalties.max(initial=0.0)
    active_set_solved = False
    for _ in range(_MOVES_PER_VARIABLE * len(x)):
        signs = np.sign(x)
        active = (x != 0) | (penalties == 0)
        if active_set_solved:
            gradient = hessian @ x - linear_term
            violations = np.where(active, -np.inf, np.abs(gradient) - penalties)
            entering = violations.argmax()
            if violations[entering] <= tolerance:
                return x
            active[entering], signs[entering] = True, -np.sign(gradient[entering])
        candidate = np.zeros_like(x)
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - penalties * signs)[active]
        )
        sign_changes = np.flatnonzero((penalties > 0) & (candidate * signs < 0))
        active_set_solved = not sign_changes.size
        if active_set_solved:
            x = candidate
        else:
            step_sizes = x[sign_changes] / (x[sign_changes] - candidate[sign_changes])
            x += step_sizes.min() * (candidate - x)
            x[sign_changes[step_sizes.argmin()]] = 0.0
    raise RuntimeError(
        f"no minimum was found within {_MOVES_PER_VARIABLE} moves per variable"
    )
