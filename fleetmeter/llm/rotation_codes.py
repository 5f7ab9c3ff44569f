"""Binary quantization of randomly rotated unit vectors, with an unbiased inner product estimator.

Based on Gao and Long, "RaBitQ" (2024). A vector is encoded as the nearest vertex of a randomly rotated hypercube.
The vertex's inner product with a query vector, divided by its inner product with the original vector (the correction
factor), is an unbiased estimate of the two vectors' inner product, with sub-Gaussian error. The query vector
is quantized to four bits per coordinate, using stochastic rounding to keep the estimate unbiased.
"""

from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from fleetmeter.llm.arrays import ArrowColumn, Ragged

_MAX_QUANTIZATION_LEVEL = 15
# Up to this dimensionality, the rotation is a dense matrix of at most 32 MiB.
_MAX_DENSE_DIMENSIONS = 2048
_MIXING_PASSES = 3


class QuantizedCodes(NamedTuple):
    """Quantized codes for vectors of the same dimensionality, stored as an array of fixed-size records."""

    records: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> Self:
        rotated, dither = _rotate(unit_vectors, seed)
        minimum = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _MAX_QUANTIZATION_LEVEL
        scaled = (rotated - minimum[:, None]) / np.where(step > 0, step, 1)[:, None]
        levels = np.minimum(scaled + dither, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)

        records = np.empty(len(unit_vectors), _code_dtype(unit_vectors.shape[1]))
        records["correction"] = np.abs(rotated).sum(axis=1) / np.sqrt(len(dither))
        records["low"], records["step"] = minimum, step
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        return cls(records)

    @classmethod
    def from_binary(cls, column: ArrowColumn, dimensions: int) -> Self:
        return cls(
            np.frombuffer(
                b"".join(column.to_numpy(zero_copy_only=False)), _code_dtype(dimensions)
            )
        )

    def as_binary(self) -> pa.Array:
        record_bytes = self.records.itemsize
        return Ragged(
            self.records.view(np.uint8), np.arange(len(self.records) + 1) * record_bytes
        ).as_binary()

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise cosine similarities between the vectors at indices `left` and `right`."""
        codes = self.records[left]
        queries = self.records[right]
        vertices = np.unpackbits(codes["signs"], axis=1).astype(np.float32) * 2 - 1
        vertices /= codes["correction"][:, None] * vertices.shape[1] ** 0.5
        levels = np.stack(
            [queries["levels"] >> 4, queries["levels"] & _MAX_QUANTIZATION_LEVEL],
            axis=2,
        ).reshape(len(queries), -1)
        return (
            vertices @ (queries["low"][:, None] + queries["step"][:, None] * levels).T
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float, confidence: float
    ) -> np.ndarray:
        """Return whether the upper confidence bound on each pair's cosine similarity is at least `threshold`.

        The false negative probability for a pair is at most `exp(-confidence ** 2 / 2)`.
        """
        num_bits = self.records["signs"].shape[1] * 8
        correction = self.records["correction"][left, None]
        rotation_variance = (
            (1 - threshold**2) * np.maximum(1 - correction**2, 0) / (num_bits - 1)
        )
        rounding_variance = self.records["step"][right] ** 2 / 4
        margin = np.sqrt(rotation_variance + rounding_variance) * (
            confidence / correction
        )
        return self.estimates(left, right) + margin >= threshold


def _code_bits(dimensions: int) -> int:
    return -(-dimensions // 64) * 64


def _code_dtype(dimensions: int) -> np.dtype:
    num_bits = _code_bits(dimensions)
    scalar_fields = [(name, "<f4") for name in ("correction", "low", "step")]
    return np.dtype(
        [
            *scalar_fields,
            ("signs", "u1", num_bits // 8),
            ("levels", "u1", num_bits // 2),
        ]
    )


def _rotate(unit_vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated vectors and dither. High-dimensional vectors use random sign flips and Hartley transforms."""
    dimensions = unit_vectors.shape[1]
    if dimensions <= _MAX_DENSE_DIMENSIONS:
        rotation, dither = _build_random_rotation(dimensions, seed)
        return unit_vectors @ rotation, dither
    rng = np.random.default_rng([seed, dimensions])
    num_bits = _code_bits(dimensions)
    for _ in range(_MIXING_PASSES):
        spectrum = np.fft.fft(
            unit_vectors * rng.choice([-1, 1], unit_vectors.shape[1]),
            num_bits,
            norm="ortho",
        )
        unit_vectors = spectrum.real - spectrum.imag
    return unit_vectors, rng.random(num_bits)


@lru_cache(maxsize=4)
def _build_random_rotation(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a uniformly random isometry into the code space, and the dither for stochastic rounding."""
    rng = np.random.default_rng([seed, dimensions])
    q, r = np.linalg.qr(rng.standard_normal((_code_bits(dimensions), dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(len(q))
