"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The orthogonal polar factor of A - sI has the eigenvalues 1 and -1, for those
of A above and below the shift s. It gives the projector onto the subspace of
the larger ones; an orthonormal basis of that subspace and of its complement
cuts A into two independent blocks, which are split in the same way. The polar
factor comes from the dynamically weighted Halley iteration, which needs only
QR factorisations and at most about six steps.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # Any lower bound of the smallest singular value will do: a low one costs a step or two.
    low = _EPS
    for _ in range(12):
        spread = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + spread)
        wa = root + np.sqrt(max(0.0, 8 - 4 * spread + 8 * (2 - low**2) / (low**2 * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(n))))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        moved, x = np.linalg.norm(after - x), (after + after.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if moved < 1e-12 or 1 - low < 10 * _EPS and moved < 1e-5:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of larger and smaller eigenvalues; None if all are equal but for rounding."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 8 * n * _EPS * np.linalg.norm(a):
        return None
    rng, best = np.random.default_rng(n), None
    # The mean has eigenvalues on both sides. One that lies on it belongs to neither, so the shift moves a little then.
    for step in (0.0, 0.03, -0.03, 0.11, -0.11, 0.23, -0.23, 0.37, -0.37):
        projector = (polar_factor(a - (mean + step * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(projector @ rng.standard_normal((n, rank)))
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        left = np.linalg.norm(basis[:, :rank].T @ a @ basis[:, rank:])
        if best is None or left < best[0]:
            best = (left, basis[:, :rank], basis[:, rank:])
        if left <= 50 * n * _EPS * np.linalg.norm(a):
            break
    return best and best[1:]


def largest_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    if len(a) == 1 or (parts := _halves(a)) is None:
        return np.diag(a)[:k].copy(), np.eye(len(a))[:, :k]
    values, vectors = np.empty(0), np.empty((len(a), 0))
    for basis in parts:
        if len(values) < k:
            block = basis.T @ a @ basis
            e, v = largest_components((block + block.T) / 2, k - len(values))
            values, vectors = np.append(values, e), np.hstack((vectors, basis @ v))
    return values, vectors
