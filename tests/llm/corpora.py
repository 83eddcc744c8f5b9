"""Small synthetic corpora for tests."""

import random
import re

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

SYLLABLES = {
    "en": "th er on an ing ed sh wh ly ou".split(),
    "de": "sch ung keit ein ch ü ä pf zu ge".split(),
    "ru": "ст но ва ли ть ко ра жи ще ны".split(),
}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=120, lang="en"):
    """Generate ``num_words`` synthetic words; different seeds give unrelated texts."""
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).strip()


def replace_words(text, *positions, by="changed"):
    """Return ``text`` with the words at the given positions replaced."""
    words = words_of(text)
    return " ".join(
        f"{by}{i}" if i in positions else word for i, word in enumerate(words)
    )


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from texts or row dicts; ``doc_id`` defaults to the list index."""
    rows = [
        {"doc_id": doc_id, "lang": "en", "source": "web"}
        | (text if isinstance(text, dict) else {"text": text})
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def add_conflicting_columns(df, *names):
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
