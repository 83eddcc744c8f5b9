import random
from collections import Counter

import numpy as np
import pytest

from mastermill.llm import frames, queries
from mastermill.llm.covariance import chi_square_quantile, fit_mcd
from mastermill.llm.quality import drop_poor_quality, evaluate_quality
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
    words_of,
)


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_chi_square_quantile_matches_known_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 3000)
    outliers = rng.normal([6, -4, 3], 0.3, (1500, 3))
    cohorts = {1: np.vstack([inliers, outliers]), -1: -inliers}
    rows = [
        (cohort, n, x)
        for cohort, points in cohorts.items()
        for n, x in enumerate(points.tolist())
    ]
    points_df = create_df(spark, rows, "cohort LONG, id LONG, x ARRAY<DOUBLE>")
    hot_cohorts_df = create_df(spark, [(1, 3)], "cohort LONG, salts INT")
    models = collect_dicts(
        fit_mcd(points_df, [0.01] * 3, hot_cohorts_df, str(tmp_path))
    )
    assert len(models) == 2
    for model in models:
        assert model["center"] == pytest.approx(
            model["cohort"] * np.array([1, 2, 3]), abs=0.1
        )
        assert np.linalg.inv(np.reshape(model["precision"], (3, 3))) == pytest.approx(
            covariance, abs=0.25
        )


def test_edge_case_counts_are_exact_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda rows, parent: plans.append(get_executed_plan(rows))
        or original_materialize(rows, parent),
    )
    rng = random.Random(6)
    texts = [
        None,
        "",
        " \n ",
        "a a a a",
        "😀\xa0é <|>",
        "x\r\nx\n\n\nx\n \n ",
        generate_text(0, 60_000),
        generate_text(1),
    ]
    texts += ["".join(rng.choices("ab#  \n\x0b", k=n)) for n in range(0, 400, 4)]
    rows = collect_dicts(
        evaluate_quality(
            add_conflicting_columns(documents(spark, texts), "words", "kept", "key")
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.items() >= compute_base_counts(texts[row["doc_id"]]).items()
        assert not (row["kept"] and row["base_failed"])
    assert plans and not any(
        "Python" in plan or "InArrow" in plan or "InPandas" in plan for plan in plans
    )


def test_quality_is_evaluated_per_cohort(spark):
    def generate_table_text(seed):
        return " | ".join(words_of(generate_text(seed)))

    good_rows = [{"text": generate_text(n)} for n in range(300)]
    good_rows += [
        {"text": generate_table_text(n), "source": "tables"} for n in range(70)
    ]
    good_rows += [
        {"text": generate_text(1), "source": None},
        *[{"doc_id": None, "text": generate_text(2), "lang": None}] * 2,
    ]
    bad_rows = [
        {"text": generate_table_text(0)},
        {"text": generate_text(0).upper()},
        {"text": generate_text(0), "source": "tables"},
    ]
    bad_rows += [
        {
            "doc_id": None,
            "text": generate_text(3).replace(" ", "$$$ "),
            "source": "rare",
        },
        {"text": None},
    ]
    good_rows = [
        row for row in good_rows if not compute_base_counts(row["text"])["base_failed"]
    ]
    filtered_df = drop_poor_quality(
        add_conflicting_columns(documents(spark, good_rows + bad_rows), "row", "key")
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        add_conflicting_columns(documents(spark, good_rows), "row", "key")
    )


def test_empty_input_returns_empty_output(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_results_match_sample_corpus_labels(spark, corpus_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_rules(spark, corpus_dir))
    }
    for row in read_parquet_rows(corpus_dir, "documents"):
        assert (
            results_by_id[row["doc_id"]].items()
            >= compute_base_counts(row["text"]).items()
        )
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_parquet_rows(corpus_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_results
                if not row["base_failed"]
            ]
        )
        > 0.99
    )
