"""Document quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.network import MLPClassifier, fit_mlp
from tenderlens.llm.rows import get_top_k_by_weight
from tenderlens.llm.texts import apply_text_udf
from tenderlens.llm.word_vectors import POOLED_WIDTH, train_word_vectors, pooled
from tenderlens.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Trained word vectors and classifier, about 8 MB regardless of corpus size."""

    word_vectors: np.ndarray
    network: MLPClassifier

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Identical texts get identical scores. Null, empty and blank texts score 0.
        """
        return apply_text_udf(self._probability, text, "double")

    def _probability(self, text: bytes) -> float:
        features = pooled(text, self.word_vectors)
        return 0.0 if features is None else float(self.network.probabilities(features))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``docs`` and the classifier on those that have ``labels``.

    The classifier is fitted on a seeded sample of at most ``max_training_rows`` labelled documents.
    Null ids, labels other than 0 and 1, labels without a document and blank texts are excluded.
    A duplicate id counts once, with its lowest label. If either class has no examples, as with
    empty tables, all non-blank texts get the same score. Other columns are ignored.
    """
    vectors = train_word_vectors(docs, text_col)
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    doc_labels = labels.select(
        labels[id_col].alias("doc_id"), labels[label_col].alias("label")
    )
    labelled = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 16) + 1
        )
    )
    labelled = materialize(labelled, "labels")
    sample = get_top_k_by_weight(
        labelled, 1 / F.col("draw"), max_training_rows, "doc_id"
    )
    embedding = apply_text_udf(
        partial(pooled, vectors=vectors), F.col("text"), "array<float>"
    )
    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("draw", "doc_id", "label", embedding.alias("features"))
        .groupBy("draw", "doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .drop_null()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_WIDTH)
    )
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy(), seed))
