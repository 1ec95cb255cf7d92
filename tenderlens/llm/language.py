"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or language. N-grams of length one
to three are extracted from lower-cased words padded with a space on each side. A text is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.arrays import ValueCounts, added, find_sorted_indices, count_values
from tenderlens.llm.texts import blocks, to_arrow_binary, apply_text_udf
from tenderlens.session import default_settings

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
TEXT_PROFILE_SIZE = 400
MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index of language profiles, with at most ``length`` entries per language.

    The posting list for ``grams[i]`` spans ``offsets[i]`` to ``offsets[i + 1]``.
    """

    languages: list[str]
    length: int
    grams: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_ranks: np.ndarray

    def identify(self, text: Column, profile_size: int = TEXT_PROFILE_SIZE) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score`` (1 - distance / max distance).

        N-grams are counted over the full text, without truncation. Frequency ties are broken by
        n-gram length and code point, and distance ties by language name. Returns ``und`` with
        score 0 if the text is null or has no letters, or if there are no profiles.
        """
        return apply_text_udf(
            lambda value: self._nearest(value, profile_size),
            text,
            "lang string, score double",
        )

    def _nearest(self, text: bytes, profile_size: int) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        by_frequency = np.sort(-counts << 32 | np.arange(len(ngrams)))[:profile_size]
        indices = find_sorted_indices(self.grams, ngrams[by_frequency & 0xFFFFFFFF])
        ranks = np.flatnonzero(indices >= 0)
        ends = self.offsets[indices[ranks] + 1]
        sizes = ends - self.offsets[indices[ranks]]
        entries = np.arange(sizes.sum()) + (ends - sizes.cumsum()).repeat(sizes)

        # An n-gram missing from a profile gets the maximum penalty, the profile length.
        distances = np.minimum(
            abs(self.entry_ranks[entries] - ranks.repeat(sizes)), self.length
        )
        scores = np.bincount(self.entry_languages[entries], self.length - distances, 1)
        return self.languages[scores.argmax()], float(
            scores.max() / (len(indices) * self.length)
        )


def train_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    language_grams: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build each language's profile by ranking n-grams across its texts, including duplicates.

    Rows with a null language or no letters are ignored, as are other columns. Empty input yields
    no profiles. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch).group_by("lang", False).aggregate([("text", "list")])
            )
            for lang, texts in zip(grouped["lang"], grouped["text_list"]):
                ngrams, counts = _count_ngrams(b" ".join(texts.as_py()))
                columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "times"])

    labelled = docs.select(
        docs[lang_col].cast("string"), to_arrow_binary(docs[text_col])
    )
    labelled = labelled.toDF("lang", "text").dropna(subset="lang")
    counts = labelled.mapInArrow(
        count_by_language, "lang string, gram long, times long"
    )
    totals = counts.groupBy("gram", "lang").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    )
    ranked = totals.withColumn("rank", rank).filter(F.col("rank") <= language_grams)
    # Enable window group limit pushdown so each task shuffles only its top n-grams per language.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(language_grams)
    }
    with default_settings(docs.sparkSession, group_limit_conf):
        entries = (
            ranked.limit(max_languages * language_grams + 1).toArrow().sort_by("gram")
        )

    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} names more than {max_languages} languages")
    ngrams, sizes = count_values(entries["gram"].to_numpy())
    offsets = np.append(0, sizes.cumsum())
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), language_grams, ngrams, offsets, language_ids, ranks
    )


def _count_ngrams(text: bytes) -> ValueCounts:
    """Return the distinct n-grams, as code points bit-packed into integers, and their counts."""
    return reduce(
        added, (count_values(_extract_ngrams(block)) for block in blocks(text or b" "))
    )


def _extract_ngrams(block: bytes) -> np.ndarray:
    lowered = f" {block.decode(errors='replace').lower()} ".encode("utf-32-le")
    is_letter = np.strings.isalpha(np.frombuffer(lowered, "<U1"))
    unigrams = np.where(
        is_letter, np.frombuffer(lowered, "<i4"), _SPACE_CODE_POINT
    ).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    return np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
