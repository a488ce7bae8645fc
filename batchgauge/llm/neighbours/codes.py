"""Binary encoding of unit vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from batchgauge.llm.udfs import from_byte_buffers

_ROTATION_STEPS = 20
_CALIBRATION_QUERIES = 512
_MIN_TRAINING_SAMPLES = 64
_LEAST_SLACK, _UNCALIBRATED_SLACK = 2.0, 4.0


@dataclass(frozen=True)
class Encoder:
    """Encodes vectors as bits: the signs of their normalised, centred and rotated components."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, bits: int) -> Encoder:
        """Learn rotations that minimise quantisation error, concatenating as many as needed for `bits` bits."""
        unit_vectors = _normalize(vectors)
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ principal_axes
        axis_count = principal_axes.shape[1]
        rng, rotations = np.random.default_rng(0), []
        for _ in range(ceil(bits / axis_count)):
            rotation = np.linalg.qr(rng.standard_normal((axis_count, axis_count))).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vt
            rotations.append(principal_axes @ rotation)
        return cls(centre, np.hstack(rotations)[:, :bits])

    @classmethod
    def random(cls, dimension: int, bits: int) -> Encoder:
        """Create a random-hyperplane encoder, seeded so that it is identical in every task."""
        return cls(
            np.zeros(dimension),
            np.random.default_rng(dimension).standard_normal((dimension, bits)),
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of booleans."""
        return (_normalize(vectors) - self.centre) @ self.rotation > 0


@dataclass(frozen=True)
class Codebook:
    """One encoder per embedding dimension. Dimensions with too few samples fall back to a random encoder.

    Attributes:
        slack: Search margin needed to reach true neighbours beyond a query's k-th nearest code, in multiples of the
            square root of that code's Hamming distance.
    """

    bits: int
    encoders: Mapping[int, Encoder]
    slack: float

    @classmethod
    def fit(cls, sample: pa.Array, bits: int, k: int, recall: float) -> Codebook:
        """Fit encoders on a sample of vectors and calibrate the slack to reach the target recall@k on that sample.

        Rotations are trained on only half of the sample, since codes of training vectors give optimistic results.
        """
        encoders, excess_distances = {}, []
        for _, vectors in _group_by_length(sample):
            if len(vectors := np.unique(vectors, axis=0)) >= max(
                _MIN_TRAINING_SAMPLES, k + 1
            ):
                encoder = encoders[vectors.shape[1]] = Encoder.fit(vectors[::2], bits)
                excess_distances += _excess_distances(
                    _normalize(vectors), encoder.encode(vectors), k, len(sample)
                )
        slack = (
            max(_LEAST_SLACK, float(np.quantile(excess_distances, recall)))
            if excess_distances
            else _UNCALIBRATED_SLACK
        )
        return cls(bits, encoders, slack)

    def encode(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's binary code, packed into bytes."""
        codes = np.zeros((len(embeddings), self.bits // 8), np.uint8)
        for row_indices, vectors in _group_by_length(embeddings):
            encoder = self.encoders.get(vectors.shape[1]) or Encoder.random(
                vectors.shape[1], self.bits
            )
            codes[row_indices] = np.packbits(encoder.encode(vectors), axis=1)
        return from_byte_buffers(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each by a power of two.

    The scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_length(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, as_matrix(embeddings.take(row_indices))


def _excess_distances(
    unit_vectors: np.ndarray, codes: np.ndarray, k: int, sample_size: int
) -> Iterator[np.ndarray]:
    for row in range(0, len(codes), ceil(sample_size / _CALIBRATION_QUERIES)):
        similarities = unit_vectors @ unit_vectors[row]
        distances = (codes != codes[row]).sum(axis=1)
        similarities[row], kth_distance = -np.inf, np.partition(distances, k)[k]
        yield (
            distances[np.argpartition(similarities, -k)[-k:]] - kth_distance
        ) / np.sqrt(kth_distance + 1)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
