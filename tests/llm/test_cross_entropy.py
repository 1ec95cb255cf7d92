import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tenderlens.llm import queries
from tenderlens.llm.cross_entropy import (
    train_bigram_models,
    score_corpus,
    score_documents,
)
from tenderlens.llm.rows import with_membership_flag
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

SMOOTHING_STRENGTH = 5.0


class ReferenceBigramModel:
    """Reference bigram model that scores text one token at a time."""

    def __init__(self, texts: list[str], vocabulary: set[str]):
        self.vocabulary = vocabulary
        self.pairs = Counter(bigram for text in texts for bigram in self.bigrams(text))
        self.words = Counter(word for _, word in self.pairs.elements())
        self.contexts = Counter(previous for previous, _ in self.pairs.elements())

    def bigrams(self, text: str | None) -> list[tuple[str, str]]:
        words = [
            word if word in self.vocabulary else "<?>" for word in (text or "").split()
        ]
        return list(pairwise(["<>", *words, "<>"]))

    def loss(self, text: str | None, prior_strength: float, counted: bool) -> float:
        excluded_counts = Counter(self.bigrams(text) if counted else [])
        token_losses = []
        smoothed_total = self.words.total() + 0.5 * (len(self.vocabulary) + 2)
        for bigram in self.bigrams(text):
            prior = prior_strength * (self.words[bigram[1]] + 0.5) / smoothed_total
            prob = (self.pairs[bigram] - excluded_counts[bigram] + prior) / (
                self.contexts[bigram[0]] + prior_strength
            )
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 80, "ta ri mo" if n < 15 else "ta ri mo ken")
        for n in range(40)
    ]
    texts += [None, "", texts[3], "ta " * 500]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    return (
        texts,
        docs_df,
        train_bigram_models(
            docs_df, docs_df.filter("doc_id < 15"), prior_strength=SMOOTHING_STRENGTH
        ),
    )


def compute_expected_rows(corpus_texts: list, texts: list, counted: bool) -> list:
    word_counts = Counter(word for text in corpus_texts[:15] for word in text.split())
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    target = ReferenceBigramModel(corpus_texts[:15], vocabulary)
    background = ReferenceBigramModel(corpus_texts, vocabulary)
    background_strength = (
        SMOOTHING_STRENGTH * background.words.total() / target.words.total()
    )
    rows = []
    for n, text in enumerate(texts):
        target_loss = target.loss(text, SMOOTHING_STRENGTH, counted and n < 15)
        background_loss = background.loss(text, background_strength, counted)
        rows.append(
            pytest.approx(
                (
                    n,
                    len(target.bigrams(text)),
                    target_loss,
                    background_loss,
                    target_loss - background_loss,
                ),
                abs=1e-5,
            )
        )
    return rows


@pytest.mark.parametrize("frequent_bigrams", [0, 40, 10**6])
def test_scores_match_brute_force_for_any_frequent_bigram_limit(
    corpus, frequent_bigrams
):
    texts, docs_df, models = corpus
    membership_flags = {"in_target": docs_df.doc_id < 15, "in_background": True}
    scored_df = score_documents(
        docs_df, models, frequent_bigrams=frequent_bigrams, **membership_flags
    )
    assert collect_sorted_rows(scored_df) == compute_expected_rows(
        texts, texts, counted=True
    )


def test_scores_unseen_and_long_texts_without_truncation(spark, corpus):
    texts, _, models = corpus
    unseen_texts = ["never seen ta before", "mo " * 400_000 + "ri ta"]
    scored_df = score_documents(
        create_documents_df(spark, unseen_texts), models, frequent_bigrams=5
    )
    assert collect_sorted_rows(scored_df) == compute_expected_rows(
        texts, unseen_texts, counted=False
    )


def test_rows_with_same_id_are_scored_as_one_document(spark, corpus):
    rows = [(None, "ta ri"), (None, "ta ri"), (1, "ta ri")]
    merged_row, single_row = collect_sorted_rows(
        score_documents(create_df(spark, DOCS_SCHEMA, rows), corpus[2])
    )
    assert merged_row == (None, 6, *single_row[2:])


def test_head_word_limit_preserves_total_token_count(corpus):
    texts, docs_df, _ = corpus
    models = train_bigram_models(docs_df, docs_df, head_words=5)
    assert models.word_counts.shape == (2, 7)
    tail_tokens = sum(
        count
        for (count,) in collect_sorted_rows(
            models.words.filter("word >= 7"), "background"
        )
    )
    total_tokens = sum(len((text or "").split()) + 1 for text in texts)
    assert models.word_counts[1].sum() + tail_tokens == models.totals[1] == total_tokens


@pytest.mark.parametrize("head_words", [0, 5])
def test_scores_match_brute_force_for_any_head_word_limit(spark, corpus, head_words):
    texts, docs_df, _ = corpus
    settings = {
        "target": docs_df.doc_id < 15,
        "head_words": head_words,
        "prior_strength": SMOOTHING_STRENGTH,
    }
    assert collect_sorted_rows(
        score_corpus(docs_df, **settings)
    ) == compute_expected_rows(texts, texts, counted=True)
    unseen_texts = [
        "never tarimo seen momomo momomo ta before",
        None,
        "tarimo " * 70_000,
    ]
    scored_df = score_documents(
        create_documents_df(spark, unseen_texts),
        train_bigram_models(docs_df, **settings),
    )
    assert collect_sorted_rows(scored_df) == compute_expected_rows(
        texts, unseen_texts, counted=False
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"w{n}" for n in range(60_000)] * 2
    random.Random(0).shuffle(words)
    texts = [" ".join(words[n::15]) for n in range(15)] + [
        " ".join(words[:500]) + " other"
    ]
    docs_df = create_documents_df(spark, texts)
    models = train_bigram_models(
        docs_df, docs_df.doc_id < 15, prior_strength=SMOOTHING_STRENGTH
    )
    scored_df = score_documents(
        docs_df, models, in_target=docs_df.doc_id < 15, in_background=True
    )
    assert collect_sorted_rows(scored_df) == compute_expected_rows(
        texts, texts, counted=True
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_target_flag_and_target_dataframe_give_same_counts(
    corpus, max_broadcast, monkeypatch
):
    monkeypatch.setattr("tenderlens.llm.cross_entropy._HELD_BIGRAMS", max_broadcast)
    _, docs_df, models = corpus
    docs_df = with_membership_flag(
        docs_df, docs_df.filter("doc_id < 15").select("doc_id"), "chosen", max_broadcast
    )
    assert collect_sorted_rows(
        train_bigram_models(docs_df, docs_df.chosen).bigrams
    ) == collect_sorted_rows(models.bigrams)


def test_handles_empty_corpora(spark):
    empty_df = create_documents_df(spark, [])
    models = train_bigram_models(empty_df, empty_df)
    assert collect_sorted_rows(score_documents(empty_df, models)) == []
    assert collect_sorted_rows(
        score_documents(create_documents_df(spark, ["some words"]), models), "score"
    ) == [(0,)]


def test_held_out_high_quality_documents_score_closer_to_target(spark):
    data_dir = get_data_dir("sf0.01")
    held_out_df = queries.read_table(spark, data_dir, "labels").filter(
        queries.assign_fold(5) == 0
    )
    scores = dict(
        collect_sorted_rows(
            queries.cross_entropy_scores(spark, data_dir), "doc_id", "score"
        )
    )
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    labels = collect_sorted_rows(held_out_df, "doc_id", "quality")
    neg_scores, pos_scores = (
        [scores[n] for n, quality in labels if quality == label] for label in (0, 1)
    )
    assert (
        sum(pos < neg for pos in pos_scores for neg in neg_scores)
        / (len(pos_scores) * len(neg_scores))
        > 0.85
    )
