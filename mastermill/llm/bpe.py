"""Byte-level BPE: encode text to token ids with offsets, and decode ids back to text."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from mastermill.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    row_ranges,
    split_batches,
    to_bytes,
    to_lists,
)
from mastermill.llm.frames import ensure_parallelism

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
BATCH_BYTES = 2 << 20
BATCH_TOKENS = 1 << 20
CACHE_BYTES = 16 << 20
WORDS_PER_CALL = 128


def byte_characters() -> list[str]:
    """Map each byte to a printable character: itself, or the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model with the GPT-2 split pattern, stored as ``tokenizers`` JSON."""

    definition: str
    token_lengths: np.ndarray

    @classmethod
    def from_ranks(cls, path: str | Path | None = None) -> "Vocabulary":
        """Read a file of base64 tokens and their ranks, by default from ``$TOKENIZER_DIR``."""
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        entries = (line.split() for line in contents.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        byte_to_char = byte_characters()

        def to_unicode(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_to_char)

        merges = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
        model = models.BPE(
            {to_unicode(token): rank for token, rank in ranks.items()},
            [
                (to_unicode(parts[0]), to_unicode(parts[1]))
                for parts in merges
                if len(parts) == 2
            ],
            ignore_merges=True,
        )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        return cls(tokenizer.to_str(), token_lengths)

    def tokenizer(self) -> Tokenizer:
        """Create a new tokenizer for this model."""
        return Tokenizer.from_str(self.definition)

    def token_bytes(self) -> pa.BinaryArray:
        """Build a lookup table from token id to bytes by inverting the byte-to-character mapping.

        Unused ids and one extra trailing entry map to U+FFFD.
        """
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        token_to_id = self.tokenizer().get_vocab()
        table = ["\ufffd".encode()] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            table[token_id] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(table, pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each ``text`` without truncation, special tokens or a shuffle.

    Returns ``doc_id``, ``ids``, and each token's code point offsets in ``starts`` and ``ends``.
    When a multi-byte character is split across tokens, their spans overlap on that character.

    Null and empty texts produce empty lists. Rows are encoded independently, so duplicate rows and
    null ids are preserved, and empty input produces empty output. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            ids, row_offsets = encoder.encode(batch["text"])
            starts, ends = _offsets(
                batch["text"], vocabulary.token_lengths[ids], row_offsets
            )
            list_columns = [
                to_lists(values, row_offsets) for values in (ids, starts, ends)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *list_columns], ["doc_id", "ids", "starts", "ends"]
            )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return _prepare_texts(docs).mapInArrow(encode_batches, schema)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the number of tokens ``encode`` produces for each row."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            _, row_offsets = encoder.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(row_offsets)}
            )

    return _prepare_texts(docs).mapInArrow(count_batches, "doc_id long, n_tokens long")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, adding the raw bytes as ``decoded`` and the string as ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids start or end mid-character, ``text`` contains U+FFFD at that position. Null and
    unknown ids also decode to U+FFFD, and a null list decodes to an empty value. Existing
    ``decoded`` and ``text`` columns are overwritten.
    """
    table = vocabulary.token_bytes()
    unknown_id = len(table) - 1

    @F.arrow_udf("binary")
    def decode_bytes(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [pa.array([], pa.binary())]
        for row_slice in row_ranges(lengths, BATCH_TOKENS):
            ids = id_lists[row_slice].flatten().fill_null(unknown_id).to_numpy()
            data, offsets = to_bytes(
                table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
            )
            chunks.append(
                from_bytes(data, offsets[lengths_to_offsets(lengths[row_slice])]).cast(
                    pa.binary()
                )
            )
        return pa.concat_arrays(chunks)

    decoded = tokens.withColumn("decoded", decode_bytes("ids"))
    return decoded.withColumn("text", _valid_text("decoded"))


def _valid_text(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs).select(
        F.col("doc_id").cast("long"), _valid_text("text").alias("text")
    )


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = map(bytes.__add__, parts, parts[1:])
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            break
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _Encoder:
    """BPE encoder that caches token ids per distinct word, so most text bypasses the tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = vocabulary.tokenizer()
        self._token_lengths = vocabulary.token_lengths
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and their row offsets."""
        data, text_offsets = to_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        row_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids_per_word.flatten().to_numpy(), row_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize ``words``, concatenating them where safe because per-call overhead dominates."""
        data, offsets = to_bytes(words)
        is_chunk_boundary = ~_safe_split_mask(data)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        ids = []
        for chunk in (
            from_bytes(data, offsets[is_chunk_boundary])
            .cast(pa.large_string())
            .to_pylist()
        ):
            ids += self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries in ``data`` that no match of the split pattern can span.

    It is safe to split between a lowercase ASCII letter and a comma or full stop, and between a
    visible character and a space or newline. Non-ASCII whitespace has the UTF-8 lead byte C2, E1,
    E2 or E3, so no split is made after a character with one of those lead bytes.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((next_byte == 0x20) | (next_byte == 0x0A)) & (prev_byte > 0x20)
    mask[2:] &= prev_byte != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    mask[1:-1] |= (
        ((next_byte == 0x2C) | (next_byte == 0x2E))
        & (prev_byte >= 0x61)
        & (prev_byte <= 0x7A)
    )
    return mask


def _offsets(
    texts: pa.Array, token_lengths: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to start and end code point offsets within each text."""
    data, text_offsets = to_bytes(texts)
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=cumulative_chars[1:])
    text_starts = np.repeat(cumulative_chars[text_offsets[:-1]], np.diff(row_offsets))
    byte_offsets = lengths_to_offsets(token_lengths)
    return (
        cumulative_chars[byte_offsets[:-1] + 1] - 1 - text_starts,
        cumulative_chars[byte_offsets[1:]] - text_starts,
    )
