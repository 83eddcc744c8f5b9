import pytest

import corpus_pipeline
from mastermill.llm.bpe import Vocabulary
from mastermill.operators.salting import join_salted
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    passage, email = (
        generate_text("shared", 60),
        "jo.7@mail.example.com",
    )  # Synthetic test data.
    texts = [generate_text(n) for n in range(60)]
    texts[1:4] = [
        f"{generate_text(1)} {passage}",
        f"{passage} {generate_text(2)}",
        f"{generate_text(3)} {email}",
    ]
    texts += [
        generate_text(4),
        replace_words(generate_text(5), 0),
        None,
        "",
        "too short",
        generate_text(6).replace(" ", "### "),
    ]
    docs_df = documents(spark, texts)
    add_conflicting_columns(docs_df, "replaced").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    stage_inputs = []

    def capture_inputs(stage):
        def run(spark, docs, sf_dir):
            stage_inputs.append({row["doc_id"]: row for row in collect_dicts(docs)})
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    _, after_quality, after_near_dedup, after_substring_dedup, after_pii = stage_inputs
    assert all(list(rows[0]) == docs_df.columns for rows in stage_inputs[1:])
    assert sorted(after_quality) == list(range(62)) and sorted(
        after_near_dedup
    ) == list(range(60))
    assert [words_of(after_substring_dedup[n]["text"]) for n in (1, 2)] == [
        words_of(generate_text(n)) for n in (1, 2)
    ]
    assert (
        email in after_substring_dedup[3]["text"] and email not in after_pii[3]["text"]
    )
    assert all(after_pii[n]["text"] == texts[n] for n in range(4, 60))
    assert all(row["n_chars"] == len(row["text"]) for row in after_pii.values())
    tokenizer = Vocabulary.from_ranks().tokenizer()
    token_counts = [(n, len(tokenizer.encode(after_pii[n]["text"]))) for n in range(60)]
    assert collect_sorted_tuples(packed_df, "doc_id", "n_tokens") == token_counts


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 2, 3, 3]),
        ("near_dedup", [None, 0, 1, 2, 3]),
        ("substring_dedup", [None, 0, 1, 2]),
        ("pii_surrogates", [None, 0, 1, 2, 3, 3]),
        ("best_fit_packing", [None, 0, 1, 2, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    row_with_nulls = {
        "doc_id": None,
        "text": generate_text(0),
        "lang": None,
        "source": None,
    }
    rows = [
        None,
        "",
        generate_text(2, 5000),
        row_with_nulls,
        *[{"doc_id": 3, "text": generate_text(3)}] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "n_tokens"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")] == ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    joined_df = join_salted(skewed_df, skewed_df.selectExpr("id AS k"), "k", "id")
    partition_ids = joined_df.selectExpr("spark_partition_id() AS task").toArrow()[
        "task"
    ]
    assert len(partition_ids) == 30_000
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 0.15 * len(
        partition_ids
    )
