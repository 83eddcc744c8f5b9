"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return the ``documents`` schema. The first stage drops null and empty texts and the second drops
duplicate rows. Every stage also accepts such rows, extra columns and empty input, as documented by
its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastermill.llm.bpe import Vocabulary, count_tokens
from mastermill.llm.frames import checkpoint_table
from mastermill.llm.near_duplicates import drop_near_duplicates
from mastermill.llm.packing import pack_sequences
from mastermill.llm.personal_data import replace_personal_data
from mastermill.llm.quality import drop_poor_quality
from mastermill.llm.queries import surrogate_key
from mastermill.llm.substrings import remove_repeated_passages
from mastermill.sources.scratch import temporary_folder
from mastermill.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their peer group."""
    return drop_poor_quality(docs.select(*DOCUMENT_COLUMNS))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that become empty."""
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(cleaned.filter("n_removed = 0 OR n_removed < n_words"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return _recompute_n_chars(
        replace_personal_data(docs.select(*DOCUMENT_COLUMNS), surrogate_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's tokens and pack them into training sequences."""
    return pack_sequences(count_tokens(docs, Vocabulary.from_ranks()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared folder."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark) as temp_dir:
        for stage in cleaning_stages:
            docs = checkpoint_table(stage(spark, docs, sf_dir), temp_dir)
        return checkpoint_table(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
