"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3
MAX_BATCH_CELLS = 1 << 21


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the fast, orthonormal Walsh-Hadamard transform along the last axis.

    The length of that axis must be a power of two.
    """
    size = vectors.shape[-1]
    for _ in range(size.bit_length() - 1):
        even, odd = vectors[..., 0::2], vectors[..., 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=-1)
    return vectors * size**-0.5


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets each.

    Each hash rotates a unit vector and returns the nearest signed axis. A bucket ID concatenates
    several hashes, the last of which uses only as many axes as the remaining bits can encode.
    Bucket IDs are unique across tables.
    """

    dimensions: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in each table."""
        return self.probes(vectors, 1)[..., 0]

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` candidate buckets per vector and table, best first."""
        batch_size = max(
            1, MAX_BATCH_CELLS // (self.tables * num_probes * 2 * self._padded)
        )
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate(
            [self._best_buckets(batch, num_probes) for batch in batches]
        )

    @property
    def _padded(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    def _best_buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Rank buckets by the summed cosine similarity of their axes.

        Scores are additive, so only the top ``num_probes`` prefixes are needed after each hash.
        """
        shape = (len(vectors), self.tables, -1)
        buckets = np.tile(np.arange(self.tables), len(vectors)).reshape(shape)
        scores = np.zeros(buckets.shape, np.float32)
        for similarities in self._closeness(vectors):
            num_axes = similarities.shape[-1]
            scores = (scores[..., None] + similarities[..., None, :]).reshape(shape)
            top_indices = (
                scores.argmax(-1, keepdims=True)
                if num_probes == 1
                else np.argsort(-scores, kind="stable")[..., :num_probes]
            )
            buckets = (
                np.take_along_axis(buckets, top_indices // num_axes, -1) * num_axes
                + top_indices % num_axes
            )
            scores = np.take_along_axis(scores, top_indices, -1)
        return buckets

    def _closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per hash, the cosine similarities of the rotated vectors to its signed axes."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((len(vectors), 1, self._padded), np.float32)
        unit_vectors[:, 0, : self.dimensions] = scaled / np.linalg.norm(
            scaled, axis=1, keepdims=True
        )
        rng = np.random.default_rng(self.seed)
        bits_per_hash = self._padded.bit_length()
        for bits_left in range(self.bits, 0, -bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (ROTATION_ROUNDS, self.tables, self._padded)
            ):
                rotated = hadamard(rotated * signs)
            projections = rotated[..., : 1 << (min(bits_left, bits_per_hash) - 1)]
            yield np.concatenate([projections, -projections], axis=-1)
