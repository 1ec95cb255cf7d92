import random
import zlib

import numpy as np
import pytest

from tenderlens.llm import network, queries, word_vectors
from tenderlens.llm.quality import train_quality_model
from tenderlens.llm.texts import token_hashes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def score_documents(model, docs_df) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score(docs_df.text))
        )
    ]


def test_words_with_same_context_get_same_vector(spark):
    docs_df = create_documents_df(
        spark, ["the cat sleeps", "the dog sleeps", "red green blue", "alone", None]
    )
    vectors = word_vectors.train_word_vectors(docs_df)
    cat, dog, green, alone = vectors[
        token_hashes(b"cat dog green alone") % word_vectors.HASH_BUCKETS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ green) < 0.5 and not alone.any()
    assert np.array_equal(
        word_vectors.train_word_vectors(docs_df.repartition(3)), vectors
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    model = network.fit_mlp(features[:1000], labels[:1000])
    assert np.mean((model.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_per_class_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "labels"), "doc_id", "quality"
        )
    )
    rows = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60).replace(" ", " " if n % 2 else "$$ ") for n in range(80)
    ]
    texts += [None, "", " \n", texts[1], generate_text(rng, 250_000)]
    label_rows = [(n, n % 2) for n in range(60)] + [
        (0, 1),
        (61, None),
        (63, 7),
        (80, 1),
        (None, 0),
    ]
    labels_df = with_conflicting_columns(
        create_df(spark, LABELS_SCHEMA, [*label_rows, (999, 0)])
    )
    docs_df = create_df(
        spark, DOCS_SCHEMA, [*enumerate(texts), (1, texts[1]), (None, "no id")]
    )
    model = train_quality_model(with_conflicting_columns(docs_df), labels_df)
    scores = score_documents(model, create_documents_df(spark, texts))
    assert [score > 0.5 for score in scores[:80]] == [False, True] * 40
    assert scores[80:84] == [0, 0, 0, scores[1]] and 0 <= scores[84] <= 1


def test_training_sample_is_capped_and_single_class_gives_constant_score(spark):
    docs_df = create_documents_df(spark, [f"text number {n}" for n in range(20)])
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(20)])
    model = train_quality_model(docs_df, labels_df, max_training_rows=8)
    assert score_documents(model, docs_df) == pytest.approx([0.9] * 20)


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_documents(model, create_documents_df(spark, [])) == []
    assert score_documents(model, create_documents_df(spark, ["words", None])) == [
        0.5,
        0,
    ]
