"""Log-likelihoods and gradients of the BG/NBD purchase model and the
gamma-gamma spend model, evaluated with NumPy on one batch of summary rows
for several parameter points at once.

Spark partitions the (deduplicated, counted) summary rows and sums the
per-partition results; one optimiser step is one small job.
"""

from __future__ import annotations

import math

import numpy as np

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for z > 0: shift by six, then the Stirling series."""
    z = np.asarray(z, dtype=float)
    w = z + 6.0
    prod = z * (z + 1) * (z + 2) * (z + 3) * (z + 4) * (z + 5)
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 / 1680)))
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - np.log(prod)


def digamma(z: np.ndarray) -> np.ndarray:
    """ψ(z) for z > 0."""
    z = np.asarray(z, dtype=float)
    w = z + 6.0
    shift = sum(1.0 / (z + k) for k in range(6))
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 / 240)))
    return np.log(w) - 0.5 * inv - series - shift


def bgnbd_terms(p: np.ndarray, x: np.ndarray, tx: np.ndarray, T: np.ndarray):
    """Per-row ln L and its gradient in (r, alpha, a, b)."""
    r, alpha, a, b = p
    rx, bx, abx, ab = r + x, b + x, a + b + x, a + b
    lat, latx = np.log(alpha + T), np.log(alpha + tx)
    la = -rx * lat
    has = x > 0
    lb = np.where(has, np.log(a) - np.log(np.where(has, b + x - 1, 1.0)) - rx * latx, -np.inf)
    m = np.maximum(la, lb)
    lse = m + np.log(np.exp(la - m) + np.exp(lb - m))
    wa, wb = np.exp(la - lse), np.exp(lb - lse)
    ll = (log_gamma(rx) - log_gamma(r) + r * np.log(alpha) + log_gamma(bx) - log_gamma(b)
          - log_gamma(abx) + log_gamma(ab) + lse)
    d_abx, d_ab = digamma(abx), digamma(ab)
    g = np.stack([
        digamma(rx) - digamma(r) + np.log(alpha) - wa * lat - wb * latx,
        r / alpha - wa * rx / (alpha + T) - wb * rx / (alpha + tx),
        d_ab - d_abx + wb / a,
        digamma(bx) - digamma(b) - d_abx + d_ab - wb / np.where(has, b + x - 1, 1.0)])
    return ll, g


def gamma_gamma_terms(p: np.ndarray, x: np.ndarray, m: np.ndarray):
    """Per-row ln L and its gradient in (p, q, gamma)."""
    pp, q, gam = p
    px = pp * x
    pxq = px + q
    lgm, lm, lx = np.log(gam + m * x), np.log(m), np.log(x)
    ll = (log_gamma(pxq) - log_gamma(px) - log_gamma(q) + q * np.log(gam) + (px - 1) * lm + px * lx - pxq * lgm)
    d_pxq = digamma(pxq)
    g = np.stack([x * (d_pxq - digamma(px) + lm + lx - lgm),
                  d_pxq - digamma(q) + np.log(gam) - lgm,
                  q / gam - pxq / (gam + m * x)])
    return ll, g
