"""Single-machine reference implementations of operators that cannot be expressed in SQL."""

import numpy as np


def lowess(x: np.ndarray, y: np.ndarray, robust_iters: int = 3) -> dict[float, float]:
    """Return the robust LOWESS fit at each distinct x, using per-row weights."""
    robust_weights = np.ones(len(x))
    for _ in range(robust_iters + 1):
        fit = {
            float(x0): _fit_local_linear(x, y, robust_weights, x0)
            for x0 in np.unique(x)
        }
        residuals = np.abs(y - [fit[x0] for x0 in x])
        cutoff = 6 * np.median(residuals)
        if cutoff == 0:
            break
        robust_weights = np.clip(1 - (residuals / cutoff) ** 2, 0, None) ** 2
    return fit


def _fit_local_linear(
    x: np.ndarray, y: np.ndarray, robust_weights: np.ndarray, x0: float
) -> float:
    distances = np.abs(x - x0)
    radius = np.sort(distances)[max(2 * len(x) // 3, 1) - 1]
    weights = (
        robust_weights * np.clip(1 - (distances / radius) ** 3, 0, None) ** 3
        if radius
        else 0 * robust_weights
    )
    if len(np.unique(x[weights > 0])) < 2:
        return float(y[x == x0].mean())
    return float(np.polyfit(x - x0, y, 1, w=np.sqrt(weights))[1])


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    differences = scores[labels == 1, None] - scores[None, labels != 1]
    return float((np.sign(differences).mean() + 1) / 2)


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> float:
    """Return total log loss plus half the squared L2 norm. The last coefficient is the unpenalised intercept."""
    log_odds = features @ coefs[:-1] + coefs[-1]
    return float(
        (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        + coefs[:-1] @ coefs[:-1] / 2
    )


def fit_logistic_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the coefficients that minimise :func:`logistic_objective` using Newton's method."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (p - labels) + penalty @ coefs
        coefs -= np.linalg.solve(design.T * (p * (1 - p)) @ design + penalty, gradient)
    return coefs


def multinomial_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised multinomial model with Newton's method and return class probabilities for ``x_test``."""

    def with_intercept(features: np.ndarray) -> np.ndarray:
        return np.column_stack([features, np.ones(len(features))])

    def predict_proba(design: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(design @ coefs.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    design = with_intercept(x_train)
    one_hot_labels = labels[:, None] == np.unique(labels)
    coefs = np.zeros((one_hot_labels.shape[1], design.shape[1]))
    penalty = np.tile([1.0] * x_train.shape[1] + [0.0], len(coefs))
    for _ in range(30):
        p = predict_proba(design)
        gradient = ((p - one_hot_labels).T @ design).ravel() + penalty * coefs.ravel()
        softmax_jacobian = p[:, :, None] * (np.eye(len(coefs)) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, design, design
        ).reshape(coefs.size, -1)
        coefs -= np.linalg.lstsq(hessian + np.diag(penalty), gradient, rcond=1e-12)[
            0
        ].reshape(coefs.shape)
    return predict_proba(with_intercept(x_test))
