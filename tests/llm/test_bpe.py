import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from mastermill.llm import bpe, queries
from tests.helpers import (
    create_df,
    collect_dicts,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FUZZ_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000\u200b'.,sltaé中😀1²!—",
    "'ll",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "t", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5000,
        generate_text(0, 20_000) * 20,
        "same",
        "same",
    ]
    texts += [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "ids", "decoded")
    rows = collect_dicts(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))

    assert len(rows) == len(texts)
    tokenizer = vocabulary.tokenizer()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (row["ids"], row["text"]) == (expected_ids(text), text)
        if len(text) < 10_000:
            assert (
                list(zip(row["starts"], row["ends"])) == tokenizer.encode(text).offsets
            )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, expected_ids
):
    first_id, second_id = expected_ids("😀")
    id_lists = [
        [first_id, second_id],
        [first_id],
        [second_id, 64],
        [None, -1, 10**6],
        [],
        None,
    ]
    decoded_df = bpe.decode(
        create_df(spark, list(enumerate(id_lists)), "n INT, ids ARRAY<INT>"), vocabulary
    )
    rows = collect_sorted_tuples(decoded_df, "n", "text", "decoded")
    assert [text for _, text, _ in rows] == [
        "😀",
        "\ufffd",
        "\ufffda",
        "\ufffd" * 3,
        "",
        "",
    ]
    assert rows[1][2] + rows[2][2] == "😀a".encode()


def test_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    docs_df = documents(spark, [{"doc_id": None, "text": "two words"}] * 2)
    assert (
        collect_sorted_tuples(bpe.count_tokens(docs_df, vocabulary)) == [(None, 2)] * 2
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_sample_corpus_round_trips(spark, corpus_dir, expected_ids):
    expected = []
    for row in read_parquet_rows(corpus_dir, "documents"):
        ids = expected_ids(row["text"])
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
            )
        )
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(result_df) == sorted(expected)
