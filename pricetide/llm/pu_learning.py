"""Learning a class from confirmed members and unlabelled rows, and estimating how common it is among the latter."""

from __future__ import annotations

import numpy as np


def nonnegative_pu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, rate: float = 0.05,
                       decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the non-negative positive-unlabelled logistic risk (Adam, whole batches).

    Both matrices have a row per text. `unlabelled` is drawn from all texts, of which a share `prior` is positive. The
    risk of taking clean texts for positive can't be negative; where its estimate is, its distance from zero counts.
    Single steps jump around zero, so the mean over the last half of the steps is returned.
    """
    (p, np_), (u, nu) = (np.unique(rows, axis=0, return_counts=True) for rows in (positive, unlabelled))
    np_, nu = np_ / max(1, np_.sum()), nu / max(1, nu.sum())
    w, first, second = np.zeros(p.shape[1] + 1), 0.0, 0.0
    late = np.zeros(len(w))
    w[-1] = np.log(prior / (1 - prior))

    def chance(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ w[:-1] + w[-1], -50, 50)))

    def pull(rows: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(rows.T @ error, error.sum())

    for step in range(1, steps + 1):
        sp, su = chance(p), chance(u)
        clean_risk = prior * np_ @ np.log1p(-np.minimum(sp, 1 - 1e-12)) - nu @ np.log1p(-np.minimum(su, 1 - 1e-12))
        clean_pull = pull(u, nu * su) - prior * pull(p, np_ * sp)
        gradient = prior * pull(p, np_ * (sp - 1)) + (clean_pull if clean_risk >= 0 else -clean_pull)
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        late += w * (step > steps // 2)
    late /= steps - steps // 2
    return late[:-1], float(late[-1])


def _separating_scores(positive: np.ndarray, unlabelled: np.ndarray, half: int, steps: int = 300,
                       rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Scores of every other row of both matrices, by a logistic fit that tells the rest of one from the other's."""
    fitted = positive[half::2], unlabelled[half::2]
    x = np.concatenate(fitted).astype(float)
    y = np.repeat([1.0, 0.0], [len(rows) for rows in fitted])
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum()))
    w, bias, first, second = np.zeros(x.shape[1]), 0.0, 0.0, 0.0
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(x @ w + bias, -50, 50))) - y)
        gradient = np.append(x.T @ error + 1e-4 * w, error.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return positive[1 - half::2] @ w, unlabelled[1 - half::2] @ w


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of the class among the unlabelled rows, 0 to 1.

    Above any score, the unlabelled rows hold at least as many members as the positives say. Where few others score
    as high, the ratio of the two shares is the class's own; `doubt` is the allowed chance that the error bound,
    which keeps thresholds with few rows from deciding, fails. Each half of the rows is scored by a fit to the other;
    the mean of the two estimates counts. Fewer than four rows of a kind give 0.5.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    shares = []
    for half in (0, 1):
        p, u = map(np.sort, _separating_scores(positive, unlabelled, half))
        above_p = 1 - np.searchsorted(p, p) / len(p)
        above_u = 1 - np.searchsorted(u, p) / len(u)
        error = sum(np.sqrt(np.log(4 / doubt) / (2 * n)) for n in (len(p), len(u)))
        best = np.argmin((above_u + error) / above_p)
        shares.append(min(1.0, above_u[best] / above_p[best]))
    return float(np.mean(shares))
