"""Regularised logistic regression on a bounded sample."""

import numpy as np

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 40, 100, 1e-5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0, ridge: float = 1e-6
) -> np.ndarray:
    """Fit a logistic regression and return the intercept followed by one weight per feature.

    Uses Newton steps, each solved by coordinate descent, to minimise the mean log loss plus `lasso` times the L1 norm
    of the weights plus `ridge` / 2 times the squared L2 norm of all coefficients. The ridge term keeps the coefficients
    finite when there is only one class. Returns all zeros if there are no examples.
    """
    coefficients = np.zeros(features.shape[1] + 1)
    if not len(labels):
        return coefficients
    design = np.column_stack([np.ones(len(labels)), features])
    penalties = np.r_[0.0, np.full(features.shape[1], lasso)]

    def compute_loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        log_loss = np.mean(np.logaddexp(0.0, logits) - labels * logits)
        return (
            log_loss + penalties @ np.abs(candidate) + ridge / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (probabilities - labels) / len(labels) + ridge * coefficients
        )
        # A zero weight whose gradient is within its L1 penalty stays zero, so the Hessian only covers the active set.
        active = np.flatnonzero((coefficients != 0) | (np.abs(gradient) > penalties))
        scaled = (
            design[:, active]
            * np.sqrt(probabilities * (1 - probabilities) / len(labels))[:, None]
        )
        hessian = scaled.T @ scaled + ridge * np.eye(len(active))
        step = np.zeros_like(coefficients)
        step[active] = (
            _coordinate_descent(
                coefficients[active], gradient[active], hessian, penalties[active]
            )
            - coefficients[active]
        )
        previous_loss = compute_loss(coefficients)
        while (
            np.abs(step).max() > _TOLERANCE
            and compute_loss(coefficients + step) > previous_loss
        ):
            step /= 2
        coefficients = coefficients + step
        if previous_loss - compute_loss(coefficients) < _TOLERANCE * previous_loss:
            break
    return coefficients


def _coordinate_descent(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise an L1-penalised quadratic approximation around `start`, one coordinate at a time."""
    point = start.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        previous_point = point.copy()
        for axis, curvature in enumerate(np.diag(hessian)):
            unpenalised = curvature * point[axis] - current_gradient[axis]
            updated = (
                np.sign(unpenalised)
                * max(abs(unpenalised) - penalties[axis], 0.0)
                / curvature
            )
            if updated != point[axis]:
                current_gradient += hessian[axis] * (updated - point[axis])
                point[axis] = updated
        if np.allclose(point, previous_point, rtol=0, atol=_TOLERANCE):
            break
    return point
