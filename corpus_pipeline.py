"""Corpus pipeline: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last preserve their input columns, regardless of name. Every stage returns an
empty DataFrame for empty input and processes text of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import queries
from tenderlens.llm.mixing import mix_documents
from tenderlens.llm.simhash import drop_near_duplicates
from tenderlens.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null and blank texts are dropped; identical texts score the same."""
    model = queries.build_quality_model(spark, docs, sf_dir)
    return docs.filter(model.score(docs["text"]) >= queries.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the highest id. Null text is treated as an empty string."""
    return queries.create_digest_index(spark).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so every source, including null, meets its target."""
    return mix_documents(docs, queries.TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the ids decode to its text.

    Null text produces no tokens and decodes to an empty string.
    """
    round_trip = queries.load_default_codec().round_trip(docs["text"]).alias("coded")
    return docs.select("doc_id", "source", "text", round_trip).select(
        "doc_id",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
