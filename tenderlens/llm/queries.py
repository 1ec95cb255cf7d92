"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.boilerplate import drop_boilerplate_lines
from tenderlens.llm.bpe import BytePairCodec
from tenderlens.llm.cross_entropy import score_corpus
from tenderlens.llm.digest_index import DigestIndex
from tenderlens.llm.language import train_language_profiles
from tenderlens.llm.mixing import MixConfig, compute_sampling_plan
from tenderlens.llm.neighbours import find_nearest_neighbours
from tenderlens.llm.pages import extract_url_host, extract_visible_text
from tenderlens.llm.quality import QualityModel, train_quality_model
from tenderlens.llm.rows import with_membership_flag
from tenderlens.llm.secret_scan import RULES, find_secrets
from tenderlens.llm.simhash import find_near_duplicate_groups
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import materialize, scratch_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)
MIN_QUALITY = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"
ROW_GROUP_BYTES = 2**27
SECRET_RULES = tuple(replace(rule, whole_match=True) for rule in RULES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table, repartitioning a single small file (usually one row group, so one task)."""
    df = read_table(spark, folder, name)
    files = df.inputFiles()
    if (
        len(files) == 1
        and HadoopFileSystem(spark).total_bytes(f"{folder}/{name}.parquet")
        <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold from its id, for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(assign_fold(5) != 0)


def build_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityModel:
    return train_quality_model(docs, read_training_labels(spark, folder))


def create_digest_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, scratch_folder(spark, "digest-index"))


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(os.path.join(folder, VOCABULARY_FILE))


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how much closer each document is to those labelled good than to the whole corpus."""
    good_ids = (
        read_training_labels(spark, folder).filter("quality = 1").select("doc_id")
    )
    docs = with_membership_flag(
        read_texts(spark, folder).select("doc_id", "text"), good_ids, "good"
    )
    return score_corpus(docs, target=docs["good"])


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text, dropping lines found on over 2% of its host's pages."""
    pages = read_texts(spark, folder, "pages").select(
        "page_id",
        extract_url_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate_lines(materialize(pages, "page-texts"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    plan = compute_sampling_plan(read_table(spark, folder, "documents"), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one for its text, via the initial load of a new index."""
    dedup_results = create_digest_index(spark).admit(
        read_table(spark, folder, "documents")
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a fifth of the labels."""
    docs = read_texts(spark, folder)
    score = build_quality_model(spark, docs, folder).score(docs["text"])
    scored = docs.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_texts(spark, folder)
    held_out = assign_fold(4) == 2
    nearest = train_language_profiles(docs.filter(~held_out)).identify(docs["text"])
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), nearest.alias("nearest")
    )
    return predictions.select("doc_id", "held_out", "nearest.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_texts(spark, folder)
    tokenized = docs.select(
        "doc_id", load_default_codec().round_trip(docs["text"]).alias("coded")
    )
    id_strings = F.col("coded.ids").cast("array<string>")
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(id_strings, ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the plaintext spans.

    Spans cover the whole match, so an assignment's span runs from its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_texts(spark, folder)
    plain_spans = F.filter("scan.spans", lambda span: span["layers"] == "")
    return docs.select(
        "doc_id", find_secrets(docs["text"], SECRET_RULES).alias("scan")
    ).select(
        "doc_id",
        *(count_plain_spans(rule.kind) for rule in SECRET_RULES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("scan.spans")).alias("spans"),
        (F.size("scan.spans") - F.size(plain_spans)).cast("long").alias("n_hidden"),
        "scan.complete",
    )
