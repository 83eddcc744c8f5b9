"""Vectorized word tokenization and rolling hashes over word spans."""

import numpy as np
import pyarrow as pa
import xxhash

from mastermill.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    splitmix64,
    offsets_to_row_indices,
    to_bytes,
)

# One odd multiplier for each 64-bit lane of the polynomial hash.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class TokenizedTexts:
    """A batch of ``texts`` split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` has words ``bounds[j]:bounds[j+1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = to_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        text_ends = self.bounds[1:][offsets_to_row_indices(self.bounds)]
        return np.flatnonzero(np.arange(len(self.starts)) + length <= text_ends)

    def hash_runs(
        self, starts: np.ndarray, stops: np.ndarray, lanes: int
    ) -> np.ndarray:
        """Hash each word span ``starts[i]:stops[i]`` into column ``i`` of ``lanes`` uint64 rows."""
        words = from_bytes(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        digests = map(
            xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        vocab_hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        hashes = np.empty((lanes, len(starts)), np.uint64)
        for lane, base in enumerate(_HASH_BASES[:lanes]):
            prefix_sums = np.zeros(len(words) + 1, np.uint64)
            terms = vocab_hashes[:, lane][encoded.indices.to_numpy()] * _compute_powers(
                base, len(words)
            )
            np.cumsum(terms, out=prefix_sums[1:])
            inverse_powers = _compute_powers(pow(base, -1, 1 << 64), len(words))[starts]
            hashes[lane] = splitmix64(
                (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers
            )
        return hashes


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
