"""Language identification by sparse multinomial logistic regression on character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    split_batches,
    to_lists,
)
from mastermill.llm.frames import ensure_parallelism
from mastermill.llm.regression import Ftrl, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
MAX_LANGUAGES = 256
CALIBRATION_EVERY = 5
BATCH_BYTES = 256 << 10

_NUM_FEATURES = 1 << FEATURE_BITS
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """IDF and weights indexed by hashed n-gram: 1 MB per language, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    labelled_df: DataFrame, max_examples: int = 6_000, optimizer: Ftrl | None = None
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Rows with a null language or no letters are ignored. Document frequencies are computed over all
    remaining rows. The weights are fitted on a hash-based sample of at most ``max_examples``
    untruncated texts, balanced across languages as far as their distinct text counts allow.
    Duplicates do not count towards a language's quota. A fifth of the sample is held out to
    calibrate the probabilities with temperature scaling.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = labelled_df.filter("lang IS NOT NULL").selectExpr(
        "make_valid_utf8(text) AS text", "string(lang) AS lang"
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    distinct_count = F.count_distinct(F.when(has_letter, F.xxhash64("text")))
    lang_counts = dict(
        labelled_df.groupBy("lang")
        .agg(distinct_count)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    labelled_df = ensure_parallelism(labelled_df).filter(has_letter)
    idf = _inverse_document_frequencies(labelled_df)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            ngrams = _count_ngrams(batch["text"])
            vectors = [
                to_lists(x, ngrams.bounds)
                for x in (ngrams.features, _tf_idf(ngrams, idf))
            ]
            yield pa.record_batch(
                [batch["draw"], batch["lang"], *vectors],
                ["draw", "lang", "features", "values"],
            )

    sample_df = _sample(labelled_df, lang_counts, max_examples)
    schema = "draw double, lang string, features array<int>, values array<float>"
    vectors = (
        sample_df.mapInArrow(vectorize, schema)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    return _fit(vectors, idf, optimizer or Ftrl())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` for each row.

    Predictions depend only on the full text and require no shuffle. A text that is null or has no
    letters gets ``und`` and a score of 0, as does every text if the model has no languages. Ties
    are broken alphabetically. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in split_batches(batches, "text", BATCH_BYTES):
            label_indices, scores = _predict(batch["text"], model)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )

    texts = ensure_parallelism(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


class _Ngrams(NamedTuple):
    """Distinct hashed n-grams and their counts per text. Feature 0 is the "no n-gram" sentinel."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


def _count_ngrams(texts: pa.Array) -> _Ngrams:
    """Count lowercased n-grams, treating characters other than letters and marks as spaces."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    chars = char_map.take(code_points)

    # N-grams with two consecutive spaces are masked out, so none crosses a text boundary.
    key_type = np.uint32 if len(texts) < 1 << (32 - FEATURE_BITS) else np.uint64
    row_prefixes = offsets_to_row_indices(offsets).astype(key_type) << FEATURE_BITS
    hashes = chars * _MULTIPLIER
    non_space = chars != _SPACE
    keys = [row_prefixes | (hashes >> (32 - FEATURE_BITS)) * non_space]
    valid = np.ones(len(chars), bool)
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + chars[shift:]) * _MULTIPLIER
        valid = valid[:-1] & (non_space[shift - 1 : -1] | non_space[shift:])
        keys.append(row_prefixes[shift:] | (hashes >> (32 - FEATURE_BITS)) * valid)
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    return _Ngrams(
        (keys & (_NUM_FEATURES - 1)).astype(np.int32),
        np.diff(key_offsets),
        run_offsets(keys >> FEATURE_BITS),
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
    )


def _tf_idf(ngrams: _Ngrams, idf: np.ndarray) -> np.ndarray:
    """Compute sublinear TF-IDF values, L2-normalized per text."""
    values = (1 + np.log(ngrams.counts, dtype=np.float32)) * idf.take(ngrams.features)
    norms = np.sqrt(np.add.reduceat(values * values, ngrams.bounds[:-1]))
    return values / np.repeat(np.maximum(norms, 1), np.diff(ngrams.bounds))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature, or 0 for unseen features.

    Every text contains feature 0, so its frequency gives the total document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_NUM_FEATURES, np.int64)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            np.add.at(frequencies, _count_ngrams(batch["text"]).features, 1)
        seen = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": seen, "df": frequencies[seen]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, df long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("df").alias("df")).toArrow()
    doc_freqs = totals["df"].to_numpy()
    idf = np.zeros(_NUM_FEATURES, np.float32)
    idf[totals["feature"].to_numpy()] = 1 + np.log(
        (1 + doc_freqs.max(initial=0)) / (1 + doc_freqs)
    )
    idf[0] = 0
    return idf


def _sample(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample distinct texts, stratified by language.

    ``draw`` is a pseudorandom rank within each language; the lowest ranks are selected first.
    """
    count_map = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )
    sample_rank = (
        F.expr("pmod(xxhash64(text), 1099511627776) / 1099511627776")
        * count_map.cast("map<string, long>")[F.col("lang")]
    )
    budget, quota = max_examples, max_examples
    for remaining_langs, n in zip(
        range(len(lang_counts), 0, -1), sorted(lang_counts.values()), strict=True
    ):
        quota = budget / remaining_langs
        budget -= min(n, quota)
    sample_df = (
        labelled_df.withColumn("draw", sample_rank)
        .filter(F.col("draw") < quota)
        .distinct()
    )
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    return (
        sample_df.orderBy("draw", "lang")
        .limit(max_examples)
        .repartition(num_partitions)
    )


def _fit(vectors: pa.Table, idf: np.ndarray, optimizer: Ftrl) -> LanguageModel:
    """Fit and calibrate a model on ``vectors``, which must be sorted by language.

    The first example of each language is never held out.
    """
    languages, labels = np.unique(vectors["lang"].to_numpy(), return_inverse=True)
    features, values = (
        [row.values.to_numpy() for row in vectors[c]] for c in ("features", "values")
    )
    examples = list(zip(features, values, labels, strict=True))
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % CALIBRATION_EVERY == 0
    weights = optimizer.fit(
        [examples[i] for i in np.flatnonzero(~is_holdout)],
        _NUM_FEATURES,
        len(languages),
    )
    logits = [values[i] @ weights[features[i]] for i in np.flatnonzero(is_holdout)]
    temperature = (
        fit_temperature(np.array(logits), labels[is_holdout]) if logits else 1.0
    )
    return LanguageModel(
        languages.tolist(), idf, np.ascontiguousarray(weights.T), temperature
    )


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 1-based language index (0 if undetermined) and its probability."""
    if not model.languages:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    ngrams = _count_ngrams(texts)
    values = _tf_idf(ngrams, model.idf)
    features = ngrams.features.astype(np.intp)
    logits = [
        np.add.reduceat(row.take(features) * values, ngrams.bounds[:-1])
        for row in model.weights
    ]
    probs = softmax(np.array(logits, float).T / model.temperature)
    return (probs.argmax(axis=1) + 1) * ngrams.has_letter, probs.max(
        axis=1
    ) * ngrams.has_letter
