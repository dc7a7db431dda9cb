"""Small test corpora for the text operators. All text is synthetic."""

import random

from pyspark.sql.functions import lit, spark_partition_id

from driftwell.session import create_local_dataframe
from tests.helpers import SCALE_OUT_CONF

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Disable auto-broadcast and AQE partition coalescing and splitting, so only the operator itself can mitigate skew.
NO_AQE_CONF = {**SCALE_OUT_CONF, "spark.sql.adaptive.enabled": "false"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Two WORDS",
    "12345 !!! ...",
    "ÉCOLE école Straße İstanbul ǅ",
    "non\u00a0breaking\u2003spaces \u0085 and\x1c controls\x00 \u00a0 here",
    "\ufeffit's we'll they'RE  'd   \n\n  x \n y \n",
    "日本語のテキスト 🙂👍🏽 привет мир é",
    "before <|endoftext|> and\n\n <|endoftext|><|endoftext|>after",
    "a" * 3_000 + " " * 700 + "=" * 1_001,
    "long text, many words. " * 30_000,
]


def generate_words(n, seed, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n)]


def generate_text(n, seed, alphabet="abcdefghijklmnop"):
    return " ".join(generate_words(n, seed, alphabet))


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA, clashing=()):
    """Create a three-partition DataFrame with a dummy column for each name in `clashing`."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in clashing})
    )


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def largest_task_share(df):
    partition_sizes = [
        n
        for _, n in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
