import random
import zlib
from collections import Counter

import pytest

from tenderlens.llm import language, queries, texts
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ta ri mo ken", "bb": "ta ri szé küß", "cc": "да не 語 𐐀"}


def compute_reference_profile(text: str, profile_size: int) -> dict[str, int]:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = [f" {word} " for word in words]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def predict_languages(profiles, docs_df, *options) -> list[tuple]:
    predictions_df = docs_df.select(
        "doc_id", profiles.identify(docs_df.text, *options).alias("guess")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df.select("doc_id", "guess.*"))
    ]


def test_distances_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 50)
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, SYLLABLES[lang]).title() + "!", lang)
        for lang in [*SYLLABLES] * 4
    ]
    reference_profiles = {
        lang: compute_reference_profile(
            " ".join(text for text, label in rows if label == lang), 50
        )
        for lang in SYLLABLES
    }
    edge_case_rows = [(None, "silent"), ("123", "silent"), ("unlabelled", None)]
    profiles = language.train_language_profiles(
        with_conflicting_columns(
            create_df(spark, LABELLED_TEXT_SCHEMA, rows + edge_case_rows)
        ),
        language_grams=50,
    )
    assert profiles.languages == list(SYLLABLES)

    samples = [
        generate_text(rng, num_words, syllables)
        for syllables in SYLLABLES.values()
        for num_words in (1, 3, 90)
    ]
    expected = []
    for sample in [*samples, "qqq"]:
        sample_profile = compute_reference_profile(sample, 30)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 50
                    for ngram, rank in sample_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        expected.append(
            (lang, pytest.approx(1 - distance / (50 * len(sample_profile))))
        )
    assert (
        predict_languages(profiles, create_documents_df(spark, [*samples, "qqq"]), 30)
        == expected
    )


def test_handles_edge_case_texts(spark):
    rng = random.Random(1)
    aa_text = generate_text(rng, 500, SYLLABLES["aa"])
    cc_text = generate_text(rng, 500, SYLLABLES["cc"])
    rows = [(aa_text, "twin"), (aa_text, "aa"), (cc_text, "cc"), (cc_text, "cc")]
    profiles = language.train_language_profiles(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows)
    )
    mostly_cc_text = f"{aa_text} " * 400 + f"{cc_text} " * 3000
    predictions = predict_languages(
        profiles,
        create_documents_df(spark, [None, "", "12 ½ -\n", aa_text, mostly_cc_text]),
        30,
    )
    assert (
        predictions[:4] == [("und", 0)] * 3 + [("aa", 1)] and predictions[4][0] == "cc"
    )


def test_empty_training_set_predicts_undetermined(spark):
    profiles = language.train_language_profiles(
        create_df(spark, LABELLED_TEXT_SCHEMA, [])
    )
    assert predict_languages(profiles, create_documents_df(spark, ["words"])) == [
        ("und", 0)
    ]
    assert predict_languages(profiles, create_documents_df(spark, [])) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train_language_profiles(
            create_df(spark, LABELLED_TEXT_SCHEMA, [("x", lang) for lang in "abc"]),
            max_languages=2,
        )


def test_identifies_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = collect_sorted_rows(queries.languages(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98 and all(
        0 <= row[3] <= 1 for row in rows
    )
