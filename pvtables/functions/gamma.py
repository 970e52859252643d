"""Gamma functions and distributions on numpy arrays."""

from __future__ import annotations

from math import erf

import numpy as np

# Above this shape a cube root of a gamma value is nearly normal.
NORMAL_FROM = 200.0
SHIFT = 8


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series after a shift."""
    x = np.asarray(x, float)
    steps = sum(np.log(x + i) for i in range(SHIFT))
    y = x + SHIFT
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - steps


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of :func:`log_gamma`."""
    x = np.asarray(x, float)
    steps = sum(1 / (x + i) for i in range(SHIFT))
    y = x + SHIFT
    return np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8) - steps


def gamma_below(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probability that a gamma variable of rate 1 is at most ``x``."""
    shape, x = np.broadcast_arrays(np.atleast_1d(np.asarray(shape, float)), np.asarray(x, float))
    root = np.cbrt(x / shape)
    normal = (root - 1 + 1 / (9 * shape)) * 3 * np.sqrt(shape)
    found = 0.5 * (1 + np.vectorize(erf, otypes=[float])(normal / np.sqrt(2)))
    few = shape < NORMAL_FROM
    # Beyond this the rest is below 1e-12.
    far = x > shape + 12 * np.sqrt(shape) + 40
    found[few & far] = 1.0
    todo = few & ~far
    a, b = shape[todo], np.maximum(x[todo], 1e-300)
    term = total = np.ones_like(a)
    n = 0
    while len(a) and (term > 1e-14 * total).any():
        n += 1
        term = term * b / (a + n)
        total = total + term
    found[todo] = total * np.exp(a * np.log(b) - b - log_gamma(a + 1))
    return np.clip(found, 0.0, 1.0)
