"""Predefined queries that run each operator on the corpus tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastermill.llm import bpe
from mastermill.llm.extraction import extract_main_text
from mastermill.llm.frames import WORD_PATTERN, checkpoint_table
from mastermill.llm.language import identify_language, train_language_model
from mastermill.llm.near_duplicates import near_duplicate_classes
from mastermill.llm.neighbours import nearest_neighbours
from mastermill.llm.packing import pack_sequences
from mastermill.llm.personal_data import replace_personal_data
from mastermill.llm.quality import evaluate_quality
from mastermill.llm.substrings import remove_repeated_passages
from mastermill.llm.warc import payload_digest, read_warc, write_warc
from mastermill.operators.salting import join_salted
from mastermill.sources.scratch import temporary_folder
from mastermill.sources.tables import get_table_path

SURROGATE_KEY_SETTING = "spark.mastermill.surrogate.secret"
# Makes demo runs reproducible. This key is public, so set SURROGATE_KEY_SETTING for real data.
DEMO_SURROGATE_KEY = "trial runs only"


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key this session uses to generate PII surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest.

    Both are computed from the bytes read back. A revisit record inherits them from its response.
    """
    with temporary_folder(spark) as temp_dir:
        write_warc(_read(spark, data_dir, "pages"), f"{temp_dir}/archives")
        records = checkpoint_table(
            read_warc(spark, f"{temp_dir}/archives").select(
                F.col("fields")["page-id"].cast("long").alias("page_id"),
                "record_type",
                F.coalesce("refers_to", "record_id").alias("holder"),
                F.length("payload").cast("long").alias("payload_bytes"),
                payload_digest("payload").alias("payload_digest"),
            )
        )
    responses = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS response_id", "payload_bytes", "payload_digest"
    )
    pages = records.select("page_id", "record_type", "holder")
    return join_salted(
        pages, responses.distinct(), "holder", "page_id", how="left"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_id, NULL) AS refers_to",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""

    @F.arrow_udf("string")
    def checksum(token_lists: pa.Array) -> pa.Array:
        token_ids = (row.values.to_numpy().astype("<u4") for row in token_lists)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in token_ids], pa.string()
        )

    vocabulary = bpe.Vocabulary.from_ranks()
    tokens = bpe.encode(_read(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        checksum("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words; return word counts and a checksum of what remains."""
    normalized_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = _read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings
    ).neighbours


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 512 to 8,192 tokens."""
    docs = _read(spark, data_dir, "documents")
    return pack_sequences(bpe.count_tokens(docs, bpe.Vocabulary.from_ranks()))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document."""
    docs = _read(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = train_language_model(docs.filter(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their positions."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark)).withColumn(
        "n_replaced", F.size("replaced")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(_read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(_read(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and select one to keep from each cluster."""
    return near_duplicate_classes(_read(spark, data_dir, "documents"))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))
