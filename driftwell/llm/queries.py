"""Queries that run each operator on its standard input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from driftwell.llm import byte_bpe
from driftwell.llm.decontamination import contamination_report
from driftwell.llm.language_id import identify_language, train_language_model
from driftwell.llm.lm_scoring import score_documents
from driftwell.llm.main_text import extract_main_text
from driftwell.llm.secret_scan import PATTERNS, find_secrets
from driftwell.llm.simhash import near_duplicate_groups
from driftwell.llm.token_counts import count_tokens
from driftwell.llm.vector_search import nearest_neighbours
from driftwell.session import new_scratch_path, ensure_min_partitions
from driftwell.sources.tables import load_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_LENGTH = 1024
QUERY_SAMPLE_INTERVAL = 100


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of every 100th embedding."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    model = train_language_model(_load_documents(spark, data_dir).filter(~held_out(4)))
    predictions = identify_language(_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = ensure_min_partitions(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE))
    return byte_bpe.round_trip(_texts(spark, data_dir), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of pattern matches, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length. The cache starts empty."""
    cache_path = new_scratch_path(spark, "token-counts")
    counts = count_tokens(
        _load_documents(spark, data_dir), tokenizer_file(TOKENIZER_FILE), cache_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_texts(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark passage."""
    return contamination_report(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out a seventh of the documents from training."""
    scored = score_documents(_load_documents(spark, data_dir), ~held_out(7))
    return scored.select(
        "doc_id", (~col("trained")).alias("held_out"), *scored.columns[2:]
    )
