"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row key digest kept keep_id fingerprint component first size copies cell count score label "
    "draw times bigram target gram rank vector id shard line_hash boilerplate coded"
).split()


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column for each internal column name. Spark cannot compare or hash maps."""
    return df.select(
        "*", *(F.create_map(F.lit(1), F.lit(2)).alias(n) for n in INTERNAL_COLUMN_NAMES)
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ri mo ken su la pe dor"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )
