import zlib

import numpy as np
import pytest

from mastermill.llm import queries
from mastermill.llm.language import identify_language, train_language_model
from mastermill.llm.regression import Ftrl, fit_temperature, softmax
from tests.helpers import collect_dicts, read_parquet_rows, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, add_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 400, "de": 30, "ru": 2}
    rows = [
        {"text": generate_text(n, 40, lang), "lang": lang}
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [
        {"text": None},
        {"text": "123", "lang": "xx"},
        {"text": "word", "lang": None},
    ]
    return train_language_model(
        add_conflicting_columns(documents(spark, rows), "draw"), max_examples=90
    )


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    texts = [generate_text("new", 12, lang).upper() for lang in ("en", "de", "ru")]
    texts += [
        generate_text("new", 300) + generate_text("new", 5000, "de") * 30,
        None,
        "",
        "12 + 3 😀",
    ]
    texts += [{"doc_id": None, "text": texts[1]}] * 2
    predictions = collect_sorted_tuples(
        identify_language(
            add_conflicting_columns(documents(spark, texts), "score"), model
        )
    )
    assert model.languages == ["de", "en", "ru"]
    assert [row[1] for row in predictions] == [
        "de",
        "de",
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1
        for _, lang, score in predictions
    )


@pytest.mark.parametrize(
    "filler", ["'schung'", "string(id)"], ids=["copies", "no letters"]
)
def test_uninformative_rows_do_not_exhaust_language_sample_quota(spark, filler):
    rows = [
        {"text": generate_text(n, 40, lang), "lang": lang}
        for lang in ("en", "de")
        for n in range(20)
    ]
    filler_df = spark.range(30_000).selectExpr(f"{filler} AS text", "'de' AS lang")
    labelled_df = documents(spark, rows).select("text", "lang").union(filler_df)
    model = train_language_model(labelled_df, max_examples=60)
    assert model.languages == ["de", "en"]
    texts = [generate_text("new", 30, lang) for lang in model.languages]
    predictions = collect_sorted_tuples(
        identify_language(documents(spark, texts), model)
    )
    assert [row[1] for row in predictions] == model.languages


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        identify_language(documents(spark, ["word"]), untrained_model)
    ) == [(0, "und", 0.0)]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_l1_penalty_zeroes_uninformative_feature():
    examples = [(np.array([n % 2, 2]), np.float32([1, 0.1]), n % 2) for n in range(200)]
    weights = Ftrl(l1=0.5).fit(examples, 3, 2)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.15)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_dir, "documents")
    }
    rows = collect_dicts(queries.language_id(spark, corpus_dir))
    assert len(rows) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
