"""Weighted MinHash for shingle sets: consistent weighted sampling, LSH bands and intersection."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mastermill.llm.arrays import splitmix64

FEATURE_BATCH_SIZE = 512
_DRAWS = 1 << 16


def pack_set(features: np.ndarray, weights: np.ndarray) -> bytes:
    """Serialize sorted, distinct 64-bit ``features`` and their ``weights`` to bytes."""
    return features.astype("<u8").tobytes() + weights.astype("<f4").tobytes()


def weighted_intersection(left: bytes, right: bytes) -> float:
    """Sum the minimum weight of each feature shared by two packed sets."""
    (features, weights), (other_features, other_weights) = _unpack_set(
        left
    ), _unpack_set(right)
    idx = np.searchsorted(other_features, features).clip(max=len(other_features) - 1)
    return float(
        np.minimum(weights, other_weights[idx])[other_features[idx] == features].sum(
            dtype=float
        )
    )


def _unpack_set(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(packed) // 12
    return np.frombuffer(packed, "<u8", size), np.frombuffer(
        packed, "<f4", size, 8 * size
    )


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), in ``bands`` of ``rows`` samples.

    For two sets, the collision probability of each sample is their weighted Jaccard similarity.
    """

    bands: int = 25
    rows: int = 5
    seed: int = 0

    @cached_property
    def _randomness(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-sample seeds and lookup tables of Gamma(2, 1) draws, indexed by feature hash."""
        rng = np.random.default_rng(self.seed)
        seeds = rng.integers(0, 1 << 64, (self.bands * self.rows, 1), np.uint64)
        r, c = rng.gamma(2, size=(2, _DRAWS)).astype(np.float32)
        return seeds, r, np.log(c)

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: one hash per (feature, quantised weight) sample."""
        seeds, gammas, log_gammas = self._randomness
        sample_idx = np.arange(len(seeds))
        min_log_a = np.full(len(seeds), np.inf)
        signature = np.zeros(len(seeds), np.uint64)
        for start in range(0, len(features), FEATURE_BATCH_SIZE):
            batch = slice(start, start + FEATURE_BATCH_SIZE)
            bits = splitmix64(features[batch] ^ seeds).view(np.uint16)
            r = gammas.take(bits[:, 0::4])
            log_c = log_gammas.take(bits[:, 1::4])
            beta = bits[:, 2::4] * np.float32(1 / _DRAWS)
            t = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            sample = features[batch][min_idx] + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(
                log_a[sample_idx, min_idx] < min_log_a, sample, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return splitmix64(signature + seeds[:, 0])

    def band_keys(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        samples = self.samples(features, weights).reshape(self.bands, self.rows)
        return samples.sum(axis=1).view(np.int64)
