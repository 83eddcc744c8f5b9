"""Exact substring deduplication with a count-min sketch prefilter."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    offsets_to_row_indices,
    to_lists,
)
from mastermill.llm.counting import (
    REQUEST_SCHEMA,
    Blocks,
    KeyCounter,
    distinct,
    pack,
    read_memo,
    read_totals,
    unpack,
)
from mastermill.llm.frames import (
    restore_passthrough_columns,
    nest_passthrough_columns,
    with_partition_key,
)
from mastermill.llm.words import TokenizedTexts

_RESULT_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<first_word: long, n_words: long>>",
}


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    depth: int = 2,
    width: int | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    1. Each block of documents builds a count-min sketch with ``depth`` rows of ``width`` counters.
       Sketches are merged by key range, so the merged sketch stays distributed. The default width
       scales with the corpus: one counter per byte, or about six per window.
    2. A sketch never underestimates, so windows with an estimate of one are unique. Only the
       remaining candidates are grouped by 128-bit fingerprint and counted exactly.
    3. Words in duplicate windows are removed along with their trailing whitespace. All occurrences
       are removed, even within a single document. Duplicates are detected on the original input.

    ``depth``, ``width`` and ``blocks`` only affect performance. Returns ``docs`` with the updated
    ``text``, ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word
    offsets). Input columns with these names are overwritten and all others are preserved.

    Null, empty and short texts are returned unchanged. Texts are never truncated. Each row is a
    separate document regardless of ``doc_id``, so duplicate rows all lose their passages. Empty
    input gives empty output.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    blocks = blocks or Blocks.covering(text_bytes, parallelism)
    passes = _BlockPasses(window, depth, width or text_bytes, blocks)

    # All three passes reuse the shuffle that partitions documents into blocks.
    keyed_docs = with_partition_key(nest_passthrough_columns(docs), "rest.doc_id")
    with_block = keyed_docs.withColumn("block", blocks.number("ticket", "text")).drop(
        "ticket"
    )
    by_block = with_block.groupBy("block")
    sketches = by_block.applyInArrow(lambda block: passes.sketch(block), REQUEST_SCHEMA)
    estimates = passes.sketch_counter.replies(sketches).groupBy("receiver")
    candidates = by_block.cogroup(estimates).applyInArrow(
        lambda block, replies: passes.suspects(block, replies), REQUEST_SCHEMA
    )
    exact_counts = passes.exact_counter.replies(candidates).groupBy("receiver")
    result_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in _RESULT_TYPES.items()
    ]
    deduplicated = by_block.cogroup(exact_counts).applyInArrow(
        lambda block, replies: passes.cut(block, replies),
        with_block.select("rest", *result_cols).schema,
    )
    return restore_passthrough_columns(
        deduplicated, **{name: F.col(name) for name in _RESULT_TYPES}
    )


@dataclass(frozen=True)
class _BlockPasses:
    """Per-block logic for each pass. Sorting by text keeps word indices stable across retries."""

    window: int
    depth: int
    width: int
    blocks: Blocks

    @property
    def sketch_counter(self) -> KeyCounter:
        return KeyCounter(self.blocks, self.depth * self.width, ceiling=2)

    @property
    def exact_counter(self) -> KeyCounter:
        return KeyCounter(self.blocks, ceiling=2)

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's local count-min sketch and return its non-zero counters."""
        _, fingerprints = self._windows(block)
        cells, counts = np.unique(self._cells(fingerprints), return_counts=True)
        return self.sketch_counter.requests(
            block["block"][0].as_py(), cells[None], counts
        )

    def suspects(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Return the fingerprints of windows the merged sketch flags as candidate duplicates."""
        starts, fingerprints = self._windows(block.sort_by("text"))
        _, inverse = distinct(self._cells(fingerprints).reshape(1, -1))
        is_candidate = (
            read_totals(replies)[inverse].reshape(self.depth, -1).min(axis=0) > 1
        )
        keys, inverse = distinct(fingerprints[:, is_candidate])
        memo = pack(np.concatenate([np.diff(starts[is_candidate], prepend=0), inverse]))
        block_id = block["block"][0].as_py()
        return self.exact_counter.requests(block_id, keys, np.bincount(inverse), memo)

    def cut(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove the words in duplicate windows from the block's documents."""
        block = block.sort_by("text")
        words = TokenizedTexts(block["text"])
        starts = np.empty(0, np.int64)
        if replies.num_rows:
            deltas, inverse = unpack(read_memo(replies)).astype(np.int64).reshape(2, -1)
            starts = np.cumsum(deltas)[read_totals(replies)[inverse] > 1]
        is_removed = _span_mask(len(words.starts), starts, starts + self.window)
        texts, spans = _remove_words(words, is_removed)
        return pa.table(
            {
                "rest": block["rest"],
                "text": pc.if_else(block["text"].is_null(), None, texts),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "removed_spans": spans,
            }
        )

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(block["text"])
        starts = words.window_starts(self.window)
        return starts, words.hash_runs(starts, starts + self.window, lanes=2)

    def _cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute each window's counter index in every sketch row using double hashing."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return rows * width + (fingerprints[0] + rows * fingerprints[1]) % width


def _span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of positions inside any span. ``starts`` and ``stops`` must each be unique."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[stops] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_words(
    words: TokenizedTexts, is_removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Drop the words flagged in ``is_removed`` and return the texts and their removed spans."""
    word_rows = offsets_to_row_indices(words.bounds)
    edges = np.ones(len(is_removed) + 1, bool)
    edges[1:-1] = (is_removed[1:] != is_removed[:-1]) | (
        word_rows[1:] != word_rows[:-1]
    )
    starts = np.flatnonzero(edges[:-1] & is_removed)
    stops = np.flatnonzero(edges[1:] & is_removed) + 1
    span_rows = word_rows[starts]

    next_word_starts = np.append(words.starts, len(words.data))[stops]
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(next_word_starts, words.byte_bounds[span_rows + 1])
    span_offsets = np.searchsorted(starts, words.bounds)
    text_offsets = (
        words.byte_bounds - lengths_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    text_data = words.data[~_span_mask(len(words.data), byte_starts, byte_stops)]
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[span_rows], stops - starts], ["first_word", "n_words"]
    )
    return from_bytes(text_data, text_offsets).cast(pa.string(), safe=False), to_lists(
        spans, span_offsets
    )
