"""Filter out documents whose text statistics are outliers for their language and source.

Everything here runs in the JVM, using built-in DataFrame and SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastermill.llm.covariance import chi_square_quantile, fit_mcd, squared_distance
from mastermill.llm.frames import WORD_PATTERN, checkpoint_table, ensure_parallelism
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.sources.scratch import temporary_folder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each statistic, transformed to be roughly normal, to its minimum standard deviation.
# Most prose has no symbols or duplicate lines, and a single one must not make a text an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
}

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COHORT_LEVELS = "array(xxhash64(0, lang, 1, source), xxhash64(2, lang), 0L)"


def evaluate_quality(
    docs: DataFrame, quantile: float = 0.999999, min_cohort_size: int = 50
) -> DataFrame:
    """Compute text statistics and flag documents using two base rules and Mahalanobis distance.

    A text fails the base rules if it has fewer than 50 words, or if over half of its words are in
    repeated trigrams. A minimum covariance determinant (MCD) estimate of ``FEATURES`` is fitted on
    all remaining texts per ``lang`` and ``source``, and texts beyond the chi-square ``quantile``
    are rejected. Groups with fewer than ``min_cohort_size`` texts fall back to their language, then
    to the whole corpus. If the corpus is also too small, outlier detection is skipped.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``distance`` (null if not
    scored). Null and empty texts have zero counts and fail. A null language or source is treated as
    a distinct value. Texts are never truncated. Equal distances give the same result, duplicate
    rows are counted separately, other columns are ignored, and empty input gives empty output.
    """
    results = _compute_quality_results(docs, quantile, min_cohort_size)
    return results.select(
        "key.doc_id", *_BASE_METRICS, "base_failed", "kept", "distance"
    )


def drop_poor_quality(
    docs: DataFrame, quantile: float = 0.999999, min_cohort_size: int = 50
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected = (
        _compute_quality_results(docs, quantile, min_cohort_size)
        .filter("NOT kept")
        .select("key")
    )
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(rejected, "key", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when IDs are null or duplicated."""
    content_hash = F.expr("xxhash64(text, 0, lang, 1, source) AS content")
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash).alias("key")


def _compute_statistics(docs: DataFrame) -> DataFrame:
    """Compute word, character and line statistics for each document.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so trigrams
    are first sorted as a packed hash and position, and only those sharing a hash are sorted by text.
    """
    texts = ensure_parallelism(docs).select(
        _row_key(),
        F.expr(f"{_COHORT_LEVELS} AS levels"),
        F.expr("coalesce(text, '') AS text"),
    )
    tokenized = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
    )
    hashed = tokenized.selectExpr(
        "*",
        """sort_array(transform(
            slice(words, 3, size(words)),
            (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) + at
        )) AS codes""",
    )
    candidates_expr = """filter(codes, (code, i) -> shiftright(code ^ get(codes, i - 1), 32) = 0
        OR shiftright(code ^ get(codes, i + 1), 32) = 0)"""
    with_trigrams = hashed.selectExpr(
        "*",
        f"""sort_array(transform(
            transform({candidates_expr}, code -> int(code & {2**32 - 1})),
            at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at)
        )) AS windows""",
    )
    duplicates_expr = """filter(windows, (window, i) ->
        window.gram = get(windows, i - 1).gram OR window.gram = get(windows, i + 1).gram)"""
    positions_expr = (
        f"flatten(transform({duplicates_expr}.at, at -> array(at, at + 1, at + 2)))"
    )
    is_repetitive_expr = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_trigrams.selectExpr(
        "key",
        "levels",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(array_distinct({positions_expr}))) AS n_repeat_words",
        "size(lines) AS n_lines",
        r"regexp_count(text, r'\p{Lu}') AS n_capitals",
        r"regexp_count(text, r'[^\p{L}\p{M}\x20\x09-\x0D]') AS n_non_letters",
    ).selectExpr("*", f"n_words < {MIN_WORDS} OR {is_repetitive_expr} AS base_failed")


def _compute_quality_results(
    docs: DataFrame, quantile: float, min_cohort_size: int
) -> DataFrame:
    with temporary_folder(docs.sparkSession) as temp_dir:
        statistics = checkpoint_table(_compute_statistics(docs), temp_dir)
        passed = statistics.filter("NOT base_failed").selectExpr(
            "*",
            "levels[0] AS group",
            "xxhash64(key) AS id",
            f"array({', '.join(FEATURES)}) AS x",
        )
        groups = checkpoint_table(_assign_cohorts(passed, min_cohort_size), temp_dir)
        passed = join_salted(
            passed, groups.drop("count"), "group", "id", find_hot_keys(groups, "group")
        )
        passed = checkpoint_table(passed, temp_dir)

        by_cohort = groups.selectExpr("explode(feeds) AS cohort", "count").groupBy(
            "cohort"
        )
        hot_keys = checkpoint_table(
            find_hot_keys(by_cohort.agg(F.sum("count").alias("count")), "cohort"),
            temp_dir,
        )
        points = passed.selectExpr("id", "x", "explode(feeds) AS cohort")
        models = fit_mcd(points, list(FEATURES.values()), hot_keys, temp_dir)
        distance = F.when(F.col("is_judged"), F.sqrt(squared_distance(len(FEATURES))))
        scored = join_salted(passed, models, "cohort", "id", hot_keys).withColumn(
            "distance", distance
        )

        max_distance = chi_square_quantile(quantile, len(FEATURES)) ** 0.5
        all_docs = scored.unionByName(
            statistics.filter("base_failed"), allowMissingColumns=True
        )
        kept_expr = (
            f"NOT base_failed AND coalesce(distance <= {max_distance}, true) AS kept"
        )
        return checkpoint_table(
            all_docs.selectExpr(
                "key", *_BASE_METRICS, "base_failed", kept_expr, "distance"
            )
        )


def _assign_cohorts(passed: DataFrame, min_cohort_size: int) -> DataFrame:
    """Assign each ``group`` the most specific ``cohort`` that is large enough to score it.

    ``feeds`` lists the cohorts whose models are fitted on the group's rows.
    """
    members = passed.groupBy("group", "levels").count()
    members = members.selectExpr(
        "group", "count", "posexplode(levels) AS (level, cohort)"
    )
    eligibility = members.groupBy("cohort").agg(
        F.expr(f"sum(count) >= {min_cohort_size} AS is_judged")
    )
    assignments = (
        join_salted(members, eligibility, "cohort", "group")
        .filter("is_judged OR level = 2")
        .groupBy("group", "count")
        .agg(
            F.expr("min_by(cohort, level) AS cohort"),
            F.expr("max(is_judged) AS is_judged"),
        )
    )
    contributors = join_salted(
        members, assignments.select("cohort").distinct(), "cohort", "group"
    )
    return assignments.join(
        contributors.groupBy("group").agg(F.collect_list("cohort").alias("feeds")),
        "group",
    )
