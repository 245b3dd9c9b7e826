"""Eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

Meant for matrices without negative eigenvalues and up to a few hundred rows, such as the scatter of integer
vectors.  Work grows with the fourth power of the number of rows.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

FRACTION = 128  # binary places of an eigenvalue
DIGITS = 90     # decimal digits of the elimination


def primes_below(limit: int, bits: int) -> np.ndarray:
    """The largest primes below `limit` (2**31 at most) whose product has more than `bits` bits."""
    small = np.arange(3, math.isqrt(limit) + 1, 2)
    small = small[[all(n % k for k in range(3, math.isqrt(n) + 1, 2)) for n in small.tolist()]]
    found, n = [], limit - 1 - limit % 2
    while sum(map(math.log2, found)) <= bits:
        if (n % small).all():
            found.append(n)
        n -= 2
    return np.array(found, np.int64)


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Reduce each matrix a[i] modulo p[i] to one with zeros below its first subdiagonal."""
    each, cube = np.arange(len(a)), p[:, None, None]
    for k in range(a.shape[1] - 2):
        pivot = k + 1 + (a[:, k + 1:, k] != 0).argmax(axis=1)
        a[each, pivot], a[:, k + 1] = a[:, k + 1].copy(), a[each, pivot]
        a[each, :, pivot], a[:, :, k + 1] = a[:, :, k + 1].copy(), a[each, :, pivot]
        inverse = np.array([pow(h, -1, q) if h else 0 for h, q in zip(a[:, k + 1, k].tolist(), p.tolist())])
        factor = a[:, k + 2:, k] * inverse[:, None] % p[:, None]
        a[:, k + 2:] = (a[:, k + 2:] - factor[:, :, None] * a[:, k + 1, None]) % cube
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2:] * factor[:, None] % cube).sum(axis=2)) % p[:, None]
    return a


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x I - matrix), the constant first, of a symmetric matrix of Python integers."""
    d = len(matrix)
    # The coefficients' absolute values sum to the product of (1 + eigenvalue), greatest if all are equal.
    mean = sum(int(matrix[i, i]) for i in range(d)) // d + 2
    p = primes_below(1 << 31, d * mean.bit_length() + 2)
    h = _hessenberg(np.stack([(matrix % q).astype(np.int64) for q in p.tolist()]), p)
    minors = np.zeros((d + 1, len(p), d + 1), np.int64)  # of the first 0, 1, ... rows and columns
    minors[0, :, 0] = 1
    for k in range(d):
        value = -h[:, k, k, None] * minors[k] % p[:, None]
        value[:, 1:] += minors[k, :, :-1]
        chain = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % p
            value -= (h[:, i, k] * chain % p)[:, None] * minors[i] % p[:, None]
        minors[k + 1] = value % p[:, None]
    # Chinese remainders, one prime at a time.
    total, product = np.zeros(d + 1, object), 1
    for q, rest in zip(p.tolist(), minors[d]):
        total = total + product * ((rest.astype(object) - total) * pow(product, -1, q) % q)
        product *= q
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def largest_roots(coefficients: list[int], most: int) -> list[tuple[int, int]]:
    """(root, multiplicity) of the `most` largest positive roots, falling, as integers of 2**-FRACTION.

    All roots must be real.  Then the sign changes among the coefficients of f(x + t) count the roots above
    t exactly.  Halving separates the roots, and the sign of f finds each place.  Roots that agree in
    all binary places count as one.
    """
    d = len(coefficients) - 1
    scaled = [c << FRACTION * (d - k) for k, c in enumerate(coefficients)]

    def above(t: int) -> int:
        shifted, power = [], 1
        for c in scaled:
            shifted.append(c * power)
            power *= t or 1
        signs = np.array(shifted, object)[::-1]
        if t:
            for k in range(d):  # f(t (x + 1))
                signs[:d + 1 - k] = np.add.accumulate(signs[:d + 1 - k])
        positive = [c > 0 for c in signs if c]
        return sum(a != b for a, b in zip(positive, positive[1:]))

    def value(t: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * t + c
        return total

    top = 1 << (max(-coefficients[d - 1], 1) << FRACTION).bit_length()
    found, open_ = [], [(0, top, above(0), 0)]
    while open_ and sum(m for _, m in found) < most:
        low, high, over_low, over_high = open_.pop()  # roots in (low, high]; the highest part is last
        if over_low == over_high:
            continue
        if over_low - over_high == 1:
            side = -1 if over_high % 2 else 1
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle) * side
                if at == 0:
                    low, high = middle - 1, middle
                elif at > 0:
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found.append((high, over_low - over_high))
            continue
        middle = (low + high) // 2
        over = above(middle)
        open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def _null_vectors(matrix: np.ndarray, root: int, many: int) -> np.ndarray:
    """`many` orthonormal vectors that matrix - root I sends to zero, by one step of inverse iteration."""
    d = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.arange(d), np.arange(d)] -= Decimal(root) / (1 << FRACTION)
        starts = np.random.default_rng(5).integers(1, 1000, (d, many))
        a = np.concatenate([a, np.array([[Decimal(v) for v in row] for row in starts.tolist()], object)], axis=1)
        least = max(abs(a[:, :d].ravel())) * Decimal(10) ** (8 - DIGITS) + Decimal(10) ** -DIGITS
        for k in range(d):
            pivot = k + int(np.argmax(abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            a[k + 1:, k + 1:] -= (a[k + 1:, k] / a[k, k])[:, None] * a[k, k + 1:]
        vectors = a[:, d:]
        for k in range(d - 1, -1, -1):
            vectors[k] = (vectors[k] - a[k, k + 1:d] @ vectors[k + 1:]) / a[k, k] if k < d - 1 else vectors[k] / a[k, k]
        out = []
        for v in vectors.T:
            v = v / max(abs(v))
            for u in out:
                v = v - (u @ v) * u
            out.append(v / (v @ v).sqrt())
        return np.array(out, float)


def components(matrix: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """Up to `most` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    matrix is symmetric, of Python integers, and has no negative eigenvalue.  Each vector's entry of largest size is
    positive.  An eigenvalue of higher multiplicity comes with as many orthogonal vectors.
    """
    values, vectors = [], [np.zeros((0, len(matrix)))]
    for root, many in largest_roots(characteristic_polynomial(matrix), most):
        values += [root / (1 << FRACTION)] * many
        vectors.append(_null_vectors(matrix, root, many))
    vectors = np.concatenate(vectors)[:most]
    lead = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)] if len(vectors) else np.zeros(0)
    return values[:most], vectors * np.sign(lead)[:, None]
