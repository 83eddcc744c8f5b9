import hashlib
import random
from collections import Counter

import pytest

from mastermill.llm import queries
from mastermill.llm.counting import MAX_FAN_OUT, Blocks
from mastermill.llm.substrings import remove_repeated_passages
from tests.helpers import collect_dicts, read_parquet_rows, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def brute_force_removed_positions(texts, window_size):
    """Return the word positions covered by repeated n-grams in each text, using brute force."""
    ngrams_per_text = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window_size)
        }
        for ngrams in ngrams_per_text
    ]


def get_remaining_words(text, removed_positions):
    return [
        word
        for position, word in enumerate(words_of(text))
        if position not in removed_positions
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"width": 1, "depth": 1}, {"blocks": Blocks(3, 2), "depth": 3}],
    ids=["defaults", "full sketch", "two levels"],
)
def test_result_is_exact_regardless_of_sketch_settings(spark, settings):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        "a\xa0b c",
        generate_text(1, 60_000),
        generate_text(1, 30),
        "x " * 50,
    ]
    texts += [
        "".join(rng.choice("abcdé") + rng.choice([" ", "\t\n"]) for _ in range(n % 25))
        for n in range(60)
    ]
    rows = collect_dicts(
        remove_repeated_passages(documents(spark, texts), window=4, **settings)
    )

    assert len(rows) == len(texts)
    expected = brute_force_removed_positions(texts, 4)
    for row in rows:
        text = texts[row["doc_id"]]
        removed_positions = expected[row["doc_id"]]
        assert words_of(row["text"]) == get_remaining_words(text, removed_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert {
            span["first_word"] + n
            for span in row["removed_spans"]
            for n in range(span["n_words"])
        } == removed_positions
        assert removed_positions or row["text"] == text


def test_preserves_whitespace_and_extra_columns_and_empties_duplicate_texts(spark):
    texts = [
        "one\n\ntwo a b c\tend\n",
        "a b c",
        *[{"doc_id": None, "text": "x y z"}] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "block", "rest", "N_Words", "a.b"
    )
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_words", "block") == [
        (None, "", 3, "extra"),
        (None, "", 3, "extra"),
        (0, "one\n\ntwo end\n", 6, "extra"),
        (1, "", 3, "extra"),
    ]


def test_duplicate_rows_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents(spark, [{"doc_id": None, "text": "x y z"}] * 900 + ["a b c"])
    cleaned_df = remove_repeated_passages(
        add_conflicting_columns(docs_df, "ticket"), window=3, blocks=Blocks(30, 1)
    )
    rows = collect_dicts(cleaned_df.selectExpr("text", "spark_partition_id() AS task"))
    assert Counter(row["text"] for row in rows) == {"": 900, "a b c": 1}
    assert max(Counter(row["task"] for row in rows).values()) < 600


@pytest.mark.parametrize("texts", [[], [None]])
def test_preserves_row_count_for_corpus_without_words(spark, texts):
    assert remove_repeated_passages(documents(spark, texts)).count() == len(texts)


def test_fan_out_stays_bounded_at_100_tb():
    blocks = Blocks.covering(10**14, cores=4000)
    assert blocks.fan_out <= MAX_FAN_OUT and blocks.levels == 3


def test_substring_dedup_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents")
    expected = []
    for row, removed_positions in zip(
        rows,
        brute_force_removed_positions([row["text"] for row in rows], 35),
        strict=True,
    ):
        digest = hashlib.sha256(
            " ".join(get_remaining_words(row["text"], removed_positions)).encode()
        ).hexdigest()
        expected.append(
            (row["doc_id"], len(words_of(row["text"])), len(removed_positions), digest)
        )
    assert collect_sorted_tuples(queries.substring_dedup(spark, corpus_dir)) == sorted(
        expected
    )
