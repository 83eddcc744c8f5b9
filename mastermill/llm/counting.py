"""Count hashed keys across a corpus and return the totals to the blocks that contain them.

A corpus has about as many windows or shingles as words, so one Spark row per key would shuffle
many times the input size. Instead, the corpus is partitioned into blocks of a few megabytes. Each
block counts its keys locally, splits the sorted keys into ranges, and emits one packed row per
range. Rows are grouped by range and summed, and the totals are routed back along the same path.

With many blocks those rows would get tiny, so ranges are refined over several levels, as in a tree
aggregation. Each group has at most ``fan_out`` rows, each about ``1 / fan_out`` of a block,
regardless of corpus size or key skew.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastermill.llm.arrays import lengths_to_offsets, run_offsets

BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 256 << 10
MAX_FAN_OUT = 512

REQUEST_SCHEMA = (
    "sender long, receiver long, keys array<binary>, counts binary, memo binary"
)
_REPLY_SCHEMA = "sender long, receiver long, counts binary, memo binary"


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, so that small values take little space."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``keys`` and the inverse index of each input column."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    sorted_keys = keys.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first, axis=1), inverse


def read_totals(replies: pa.Table) -> np.ndarray:
    """Return the totals from one block's replies, in the order its keys were sent."""
    chunks = map(unpack, replies.sort_by("sender")["counts"].to_pylist())
    return np.concatenate([np.empty(0, np.uint64), *chunks])


def read_memo(replies: pa.Table) -> bytes:
    """Return the ``memo`` payload that a block attached to its requests."""
    return replies["memo"].drop_null()[0].as_py()


@dataclass(frozen=True)
class Blocks:
    """A hash partitioning of a corpus into ``fan_out ** levels`` blocks."""

    fan_out: int
    levels: int

    @classmethod
    def covering(cls, text_bytes: int, cores: int) -> "Blocks":
        """Size blocks at up to about ``BLOCK_BYTES``, or smaller if needed to use all cores."""
        min_blocks = min(4 * cores, text_bytes // MIN_BLOCK_BYTES)
        target_blocks = max(1, min_blocks, math.ceil(text_bytes / BLOCK_BYTES))
        levels = max(1, math.ceil(math.log(target_blocks, MAX_FAN_OUT)))
        return cls(math.ceil(target_blocks ** (1 / levels)), levels)

    def number(self, *columns: str) -> Column:
        """Return each row's block ID, computed by hashing ``columns``."""
        return F.pmod(F.xxhash64(*columns), F.lit(self.fan_out**self.levels))


@dataclass(frozen=True)
class KeyCounter:
    """Sums key counts across ``blocks``, capping totals at ``ceiling`` if it is set.

    A key is a column of unsigned 64-bit lanes. The first lane must be uniformly distributed
    below ``key_space``.
    """

    blocks: Blocks
    key_space: int = 1 << 64
    ceiling: int | None = None

    def requests(
        self,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        memo: bytes | None = None,
        level: int = 0,
    ) -> pa.Table:
        """Encode one block's sorted, distinct ``keys`` as ``REQUEST_SCHEMA`` rows.

        Each level routes a row by replacing one digit of the sender ID with the corresponding
        digit of the key range. ``memo`` is passed through to the replies unchanged.
        """
        fan_out = self.blocks.fan_out
        levels = self.blocks.levels
        stride = fan_out ** (levels - 1 - level)
        half_range = np.uint64(self.key_space // 2 // fan_out**levels + 1)
        digits = (
            ((keys[0] >> np.uint64(1)) // half_range).astype(np.int64)
            // stride
            % fan_out
        )
        offsets = run_offsets(digits)
        slices = list(map(slice, offsets, offsets[1:]))
        counts = self._capped(counts)
        memos = [
            memo if i == sender % len(slices) else None for i in range(len(slices))
        ]
        return pa.table(
            {
                "sender": np.full(len(slices), sender),
                "receiver": sender
                + (digits[offsets[:-1]] - sender // stride % fan_out) * stride,
                "keys": pa.array(
                    [_pack_keys(keys[:, s]) for s in slices], pa.list_(pa.binary())
                ),
                "counts": pa.array([pack(counts[s]) for s in slices], pa.binary()),
                "memo": pa.array(memos, pa.binary()),
            }
        )

    def replies(self, requests: DataFrame, level: int = 0) -> DataFrame:
        """Compute the corpus-wide totals for the keys in ``requests``.

        Group the result by ``receiver`` and decode each group with ``read_totals``.
        """
        grouped = requests.groupBy("receiver")
        if level == self.blocks.levels - 1:
            return grouped.applyInArrow(
                lambda table: self._sum_up(table), _REPLY_SCHEMA
            )
        forward = partial(self._forward, level + 1)
        next_level_df = self.replies(
            grouped.applyInArrow(lambda table: forward(table), REQUEST_SCHEMA),
            level + 1,
        )
        return grouped.cogroup(next_level_df.groupBy("receiver")).applyInArrow(
            _relay_replies, _REPLY_SCHEMA
        )

    def _capped(self, counts: np.ndarray) -> np.ndarray:
        return counts if self.ceiling is None else np.minimum(counts, self.ceiling)

    def _sum_up(self, requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        return merged.replies(self._capped(merged.sums()))

    def _forward(self, level: int, requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        relay_id = requests["receiver"][0].as_py()
        return self.requests(relay_id, merged.keys, merged.sums(), level=level)


class _MergedRequests:
    """The requests for one key range, with their keys merged and deduplicated."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests
        chunks = [_unpack_keys(lanes) for lanes in requests["keys"].to_pylist()]
        self._bounds = lengths_to_offsets([chunk.shape[1] for chunk in chunks])
        self.keys, self._places = distinct(np.concatenate(chunks, axis=1))

    def sums(self) -> np.ndarray:
        counts = np.concatenate(
            [unpack(chunk) for chunk in self._requests["counts"].to_pylist()]
        )
        return np.bincount(self._places, counts).astype(np.uint64)

    def replies(self, totals: np.ndarray) -> pa.Table:
        chunks = np.split(totals[self._places], self._bounds[1:-1])
        return pa.table(
            {
                "sender": self._requests["receiver"],
                "receiver": self._requests["sender"],
                "counts": pa.array(map(pack, chunks), pa.binary()),
                "memo": self._requests["memo"],
            }
        )


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    return _MergedRequests(requests).replies(read_totals(replies))


def _pack_keys(keys: np.ndarray) -> list[bytes]:
    return [pack(np.diff(keys[0], prepend=np.uint64(0))), *map(pack, keys[1:])]


def _unpack_keys(lanes: list[bytes]) -> np.ndarray:
    return np.stack([np.cumsum(unpack(lanes[0])), *map(unpack, lanes[1:])])
