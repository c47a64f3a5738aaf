"""Largest eigenpairs of a symmetric matrix known only by its products, by a block Jacobi-Davidson method.

A product is a pass over all data, so it's taken for a whole block of vectors at once. What is held here depends on the
matrix's width and on the number of eigenpairs, not on the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

GUARD = 8  # directions beyond the wanted ones, which keep close eigenvalues apart
INNER_STEPS = 4  # of MINRES for each correction
LARGEST_BASIS = 6  # times the block, before the basis is cut back to the best directions
TOLERANCE = 1e-12  # of the largest eigenvalue, for the length of every residual

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, each column a symmetric system of its own, after ``steps`` products."""
    solution = np.zeros_like(right)
    size = np.linalg.norm(right, axis=0)
    left, now = np.zeros_like(right), right / np.maximum(size, np.finfo(float).tiny)
    off, remaining = np.zeros_like(size), size.copy()
    cosine, sine = np.ones((2, len(size))), np.zeros((2, len(size)))  # of the last two rotations, the older one first
    older, old = np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        image = product(now)
        diagonal = (now * image).sum(axis=0)
        image = image - diagonal * now - off * left
        following = np.linalg.norm(image, axis=0)
        far = sine[0] * off
        near = sine[1] * diagonal + cosine[1] * cosine[0] * off
        pivot = cosine[1] * diagonal - sine[1] * cosine[0] * off
        length = np.hypot(pivot, following)
        usable = length > 1e-14 * np.maximum(size, 1e-300)
        length = np.where(usable, length, 1.0)
        cosine, sine = np.array([cosine[1], pivot / length]), np.array([sine[1], following / length])
        older, old = old, (now - far * older - near * old) / length
        solution = solution + np.where(usable, cosine[1] * remaining, 0.0) * old
        remaining = -sine[1] * remaining
        left, now = now, image / np.where(following > 0, following, 1.0)
        off = following
    return solution


def _fresh(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``directions`` add to ``basis``."""
    directions = directions / np.maximum(np.linalg.norm(directions, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
    vectors, sizes, _ = np.linalg.svd(directions, full_matrices=False)
    vectors = vectors[:, sizes > 1e-10]
    vectors, _ = np.linalg.qr(vectors - basis @ (basis.T @ vectors))
    return vectors[:, : basis.shape[0] - basis.shape[1]]


def largest_eigenpairs(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues (all, if the matrix is smaller), falling, and unit eigenvectors as columns.

    Each round takes the best approximations within the basis so far (Rayleigh-Ritz). Those whose residual is at the
    precision of doubles are locked: they stay in the basis and get no more corrections. The others' corrections solve the
    equation of Jacobi and Davidson, across from all approximations, by a few steps of MINRES.
    """
    wanted = min(wanted, width)
    block = min(width, wanted + GUARD)
    random = np.random.default_rng(0)
    basis, _ = np.linalg.qr(random.standard_normal((width, block)))
    images = product(basis)
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images[:, :block] - basis[:, :block] * values[:block]
        open_ = np.linalg.norm(residuals, axis=0) > TOLERANCE * abs(values[0])
        if not open_[:wanted].any() or basis.shape[1] == width:
            return values[:wanted], basis[:, :wanted]
        if basis.shape[1] > LARGEST_BASIS * block:
            basis, images = basis[:, : 2 * block], images[:, : 2 * block]
        known, shifts = basis[:, :block], values[:block][open_]

        def across(vectors: np.ndarray) -> np.ndarray:
            return vectors - known @ (known.T @ vectors)

        def shifted(vectors: np.ndarray) -> np.ndarray:
            vectors = across(vectors)
            return across(product(vectors) - vectors * shifts)

        corrections = minres(shifted, -across(residuals[:, open_]), INNER_STEPS)
        added = _fresh(corrections, basis)
        if not added.shape[1]:  # nothing new: go on in any direction
            added = _fresh(random.standard_normal((width, block)), basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
