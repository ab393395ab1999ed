"""Turning a classifier's scores into probabilities."""

from __future__ import annotations

import numpy as np


def calibrate(raw: np.ndarray, label: np.ndarray, totals: tuple[int, int] | None = None) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scores and labels (Newton's method).

    Labels are softened as if one more row of each class had been seen, which keeps the
    curve finite where the classes are apart.  With a single class the slope is 1.

    ``totals`` are the numbers of bad and good rows that the scores were sampled from.  Rows
    are weighted to those shares, so a probability doesn't depend on the sample's balance.
    """
    good, bad = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    weight = np.ones(len(raw))
    if totals and good and bad:
        weight = np.where(label == 1, totals[1] / good, totals[0] / bad) * len(raw) / sum(totals)
    scale = raw.std() or 1.0
    x = np.stack([(raw - raw.mean()) / scale, np.ones(len(raw))])
    w = np.array([1.0, 0.0])
    for _ in range(50 if good and bad else 0):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (weight * (target - p)) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1] - w[0] * raw.mean() / scale)
