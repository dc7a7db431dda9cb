"""From raw documents to token ids: language filter, near-deduplication, decontamination, redaction and encoding.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the table directory. Its result is checkpointed
to Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from driftwell.llm import byte_bpe
from driftwell.llm.decontamination import drop_contaminated
from driftwell.llm.language_id import identify_language, train_language_model
from driftwell.llm.queries import RANKS_FILE, tokenizer_file
from driftwell.llm.secret_scan import redact_secrets
from driftwell.llm.simhash import drop_near_duplicates
from driftwell.session import build_session, new_scratch_path, ensure_min_partitions
from driftwell.sources.tables import load_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text``, so columns added by operators cannot overwrite the originals."""
    return ensure_min_partitions(docs).select(struct("*").alias("document"), "text")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents, then drop documents with no letters or an ambiguous language.

    Null and empty texts are dropped. Null labels are allowed, but if all labels are null no language can be identified.
    """
    return (
        identify_language(_wrap_rows(docs), train_language_model(docs))
        .filter("NOT ambiguous")
        .select("document.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    document = col("document")
    redacted = col("redacted")
    masked = document.withField("text", redacted).withField("n_chars", length(redacted))
    df = redact_secrets(_wrap_rows(docs)).withColumn(
        "document", when(redacted.isNull(), document).otherwise(masked)
    )
    return df.select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_back``.

    Null text is encoded as an empty string.
    """
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE))
    encoded = (
        col("document")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField("decodes_back", col("decoded") == coalesce("text", lit("")))
    )
    return (
        byte_bpe.round_trip(_wrap_rows(docs), ranks)
        .select(encoded.alias("document"))
        .select("document.*")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's checkpointed output."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
