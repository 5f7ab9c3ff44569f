"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham 2013).

The polar factor of the shifted matrix is +1 on eigenvectors with eigenvalues above the shift and -1 on those below.
This gives the projector onto an invariant subspace, which splits the problem into two smaller ones.
"""

from collections.abc import Iterator

import numpy as np

from fleetmeter.errors import JobError

EPSILON = np.finfo(float).eps
_MAX_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    The weights are chosen so that a lower bound on the singular values converges to 1 as fast as possible, taking
    six iterations from machine epsilon.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = (
            root
            + np.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces with only smaller eigenvalues are not split further. Each vector's largest-magnitude entry is positive,
    and repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    tolerance = 10 * EPSILON * np.sqrt(size) * np.linalg.norm(matrix / scale)
    eigenvalues = []
    eigenvectors = []
    stack = [(matrix / scale, np.eye(size))]
    while stack and len(eigenvalues) < count:
        block, basis = stack.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            eigenvalues.extend(block.diagonal() * scale)
            eigenvectors.extend(
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in basis.T
            )
        else:
            stack += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in _split_spectrum(block, tolerance)
            ]
    order = np.argsort(-np.array(eigenvalues), kind="stable")[:count]
    return (
        np.array(eigenvalues)[order],
        np.reshape(eigenvectors, (len(eigenvalues), size))[order].T,
    )


def _split_spectrum(
    block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift."""
    size, rng = len(block), np.random.default_rng(0)
    for shift in _generate_shifts(block, rng):
        projector = (
            _symmetrize(polar_factor(block - shift * np.eye(size))) + np.eye(size)
        ) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
            )
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return lower, upper
    raise JobError(f"none of {_MAX_SHIFTS} shifts splits the spectrum")


def _generate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, which tends to bisect the spectrum, then random shifts in case it is an eigenvalue."""
    yield np.median(block.diagonal())
    mean = block.diagonal().mean()
    # There are eigenvalues at least this far from the mean on either side.
    radius = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + radius * rng.uniform(-0.5, 0.5, _MAX_SHIFTS - 1)


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
