"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained, one on a target corpus and one on a background corpus. Both use the
target's vocabulary, map out-of-vocabulary tokens to the unknown word, and apply the same smoothing:

    P(word | previous) = (count(previous, word) + k P(word)) / (count(previous) + k)

The background's k is scaled by the ratio of the corpus sizes. This makes the models comparable, as
downsampling the background to the target's size would, while still training on every document.

Word and bigram counts grow with the corpus, so they stay in DataFrames. Tasks hold only the most
frequent words and bigrams in memory, as these hot keys would skew a join. The rest are joined
with the count tables, so scores do not depend on the frequency cutoffs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import HashIndex, added, find_runs, count_values
from tenderlens.llm.rows import get_top_k_by_weight
from tenderlens.llm.texts import to_arrow_binary
from tenderlens.llm.vocabulary import (
    BOUNDARY,
    HEAD_WORDS,
    Vocabulary,
    build_vocabulary,
    decode_word_ids,
)
from tenderlens.session import default_settings
from tenderlens.sources.scratch import materialize

PRIOR_STRENGTH = 500.0
FREQUENT_BIGRAMS = 2**18

MODELS = ("target", "background")
# Losses are summed in fixed point at this resolution, so sums do not depend on row order.
_LOSS_RESOLUTION = 2.0**-20
_HELD_BIGRAMS = 2**21
# Each step materializes its result, after which its shuffle files only waste disk space.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class BigramModels:
    """Target and background models, with counts per ``bigram`` and per ``word``.

    The arrays have one row per model; ``word_counts`` covers only the vocabulary's head words.
    """

    vocabulary: Vocabulary
    bigrams: DataFrame
    words: DataFrame
    word_counts: np.ndarray
    totals: np.ndarray
    strengths: np.ndarray

    def prior(self, model_idx: int, count: np.ndarray | Column) -> np.ndarray | Column:
        """Return k P(word), using additive smoothing with a pseudocount of 0.5."""
        smoothed_total = self.totals[model_idx] + 0.5 * self.vocabulary.n_words
        return (count + 0.5) * float(self.strengths[model_idx] / smoothed_total)


def train_bigram_models(
    background: DataFrame,
    target: DataFrame | Column,
    text_col: str = "text",
    head_words: int = HEAD_WORDS,
    prior_strength: float = PRIOR_STRENGTH,
) -> BigramModels:
    """Train both models by counting every token and bigram, including those in duplicate rows.

    ``target`` is either a separate corpus or a filter on the background rows. The vocabulary
    contains all target tokens that occur at least twice; tasks hold the ``head_words`` most
    frequent in memory. An empty target gives an empty vocabulary, so scores then depend only on
    text length.
    """

    def with_membership_flags(docs: DataFrame, *flags: Column | bool) -> DataFrame:
        return docs.select(
            to_arrow_binary(docs[text_col]).alias("text"),
            *_build_membership_flags(*flags),
        )

    if isinstance(target, Column):
        texts = with_membership_flags(background, target, True)
    else:
        texts = with_membership_flags(target, True, False).union(
            with_membership_flags(background, False, True)
        )
    with default_settings(texts.sparkSession, _LOW_DISK_USAGE_CONF):
        vocabulary = build_vocabulary(texts.filter("in_target"), head_words)
        with vocabulary.numbered(texts) as encoded_df:
            return _build_models(encoded_df, vocabulary, prior_strength)


def score_documents(
    docs: DataFrame,
    models: BigramModels,
    in_target: Column | bool = False,
    in_background: Column | bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_bigrams: int = FREQUENT_BIGRAMS,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per ``doc_id``.

    Losses are in bits per token over the full text, including an end-of-text token. The score is
    the target loss minus the background loss, so lower means more similar to the target.
    ``in_target`` and ``in_background`` flag the documents each model was trained on. A flagged
    document's own bigrams are subtracted from the counts (leave-one-out), since the model would
    otherwise favour every rare phrase it saw in that document.

    Null or empty text has only the end-of-text token. Rows that share an ID, including null, are
    scored as one document. Empty input returns no rows, and other columns are ignored.
    """
    texts = _select_text_columns(docs, id_col, text_col, in_target, in_background)
    with default_settings(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        with models.vocabulary.numbered(texts) as encoded_df:
            scored_df = _score_first_pass(encoded_df, models, frequent_bigrams)
        return _apply_loss_corrections(scored_df, models)


def score_corpus(
    docs: DataFrame,
    target: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    head_words: int = HEAD_WORDS,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Train on ``docs`` and score them as in ``score_documents``, encoding the words only once."""
    texts = _select_text_columns(docs, id_col, text_col, target, True)
    with default_settings(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        vocabulary = build_vocabulary(texts.filter("in_target"), head_words)
        with vocabulary.numbered(texts) as encoded_df:
            models = _build_models(encoded_df, vocabulary, prior_strength)
            scored_df = _score_first_pass(encoded_df, models, FREQUENT_BIGRAMS)
        return _apply_loss_corrections(scored_df, models)


def _build_models(
    texts: DataFrame, vocabulary: Vocabulary, prior_strength: float
) -> BigramModels:
    counts = texts.select("words", "in_target", "in_background").mapInArrow(
        partial(_count_bigrams, vocabulary.size),
        "bigram long, target long, background long",
    )
    bigrams = materialize(
        counts.groupBy("bigram").sum(*MODELS).toDF("bigram", *MODELS), "bigrams"
    )
    words = bigrams.groupBy(F.col("bigram") % vocabulary.size).sum(*MODELS)
    words = materialize(words.toDF("word", *MODELS), "word-counts")

    head_ids, *counts = words.filter(F.col("word") < vocabulary.tail_start).toArrow()
    word_counts = np.zeros((len(MODELS), vocabulary.tail_start))
    word_counts[:, head_ids.to_numpy()] = [column.to_numpy() for column in counts]
    totals = np.array([total or 0 for total in words.groupBy().sum(*MODELS).first()])
    corpus_sizes = np.maximum(totals, 1)
    strengths = prior_strength * corpus_sizes / corpus_sizes[0]
    return BigramModels(vocabulary, bigrams, words, word_counts, totals, strengths)


def _ends_in_head(vocabulary: Vocabulary) -> Column:
    return F.col("bigram") % vocabulary.size < vocabulary.tail_start


def _score_first_pass(
    texts: DataFrame, models: BigramModels, frequent_bigrams: int
) -> DataFrame:
    head_bigrams = models.bigrams.filter(_ends_in_head(models.vocabulary))
    total_count = F.col("target") + F.col("background")
    scorer = _FirstPassScorer(
        models,
        get_top_k_by_weight(head_bigrams, total_count, frequent_bigrams, "bigram"),
    )

    @F.arrow_udf(_FirstPassScorer.RESULT)
    def score_frequent(
        texts: pa.Array, in_target: pa.Array, in_background: pa.Array
    ) -> pa.Array:
        return scorer.score(texts, np.array([in_target, in_background]))

    scored_df = texts.withColumn(
        "first", score_frequent("words", "in_target", "in_background")
    )
    return materialize(
        scored_df.select("doc_id", "in_target", "in_background", "first.*"), "losses"
    )


def _apply_loss_corrections(scored_df: DataFrame, models: BigramModels) -> DataFrame:
    ends_in_head = _ends_in_head(models.vocabulary)
    rare_bigrams = scored_df.select(
        "doc_id",
        "in_target",
        "in_background",
        F.inline(F.arrays_zip("bigram", "times")),
    )
    partial_losses = scored_df.select("doc_id", "n_tokens", *MODELS)
    for corrections in (
        _compute_rare_bigram_corrections(
            rare_bigrams.filter(ends_in_head),
            models.bigrams.filter(ends_in_head),
            models,
        ),
        _compute_tail_losses(
            rare_bigrams.filter(~ends_in_head),
            models.bigrams.filter(~ends_in_head),
            models,
        ),
    ):
        doc_totals = materialize(
            corrections.groupBy("doc_id").sum(*MODELS).toDF("doc_id", *MODELS), "sums"
        )
        partial_losses = partial_losses.union(
            doc_totals.select("doc_id", F.lit(0), *MODELS)
        )
    losses = partial_losses.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        *(
            (F.sum(m) * _LOSS_RESOLUTION / F.sum("n_tokens")).alias(f"{m}_loss")
            for m in MODELS
        ),
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _select_text_columns(
    docs: DataFrame, id_col: str, text_col: str, *flags: Column | bool
) -> DataFrame:
    columns = docs[id_col].alias("doc_id"), to_arrow_binary(docs[text_col]).alias(
        "text"
    )
    return docs.select(*columns, *_build_membership_flags(*flags))


def _build_membership_flags(*flags: Column | bool) -> list[Column]:
    flag_cols = (F.coalesce(F.lit(flag), F.lit(False)) for flag in flags)
    return [flag_col.alias(f"in_{model}") for flag_col, model in zip(flag_cols, MODELS)]


def _encode_bigrams(words: pa.Scalar, size: int) -> np.ndarray:
    """Encode each bigram of a text as ``previous_word_id * size + word_id``."""
    padded_ids = np.concatenate([[BOUNDARY], decode_word_ids(words), [BOUNDARY]])
    return padded_ids[:-1] * size + padded_ids[1:]


def _count_bigrams(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's bigrams, tagged with one bit per model, flushing the buffer when full."""

    def aggregate_by_model(keys: np.ndarray, occurrences: np.ndarray) -> pa.RecordBatch:
        starts, _ = find_runs(keys >> 2)
        counts = (
            np.add.reduceat(occurrences * (keys >> bit & 1), starts) for bit in (0, 1)
        )
        return pa.record_batch([keys[starts] >> 2, *counts], ["bigram", *MODELS])

    buffer = empty_counts = count_values(np.empty(0, np.int64))
    for texts, in_target, in_background in (
        batch.columns for batch in filter(len, batches)
    ):
        bigrams_by_text = [_encode_bigrams(words, size) for words in texts]
        bigrams = np.concatenate(bigrams_by_text)
        lengths = list(map(len, bigrams_by_text))
        membership_bits = np.array(in_target) + 2 * np.array(in_background)
        buffer = added(
            buffer, count_values(bigrams << 2 | membership_bits.repeat(lengths))
        )
        if len(buffer[0]) > _HELD_BIGRAMS:
            yield aggregate_by_model(*buffer)
            buffer = empty_counts
    yield aggregate_by_model(*buffer)


class _FirstPassScorer:
    """Computes each text's losses with rare bigrams treated as unseen, and lists those bigrams.

    A token's loss is log((count(previous) + k) / prior) - log(1 + count(previous, word) / prior).
    Only the second term, the loss reduction, depends on the bigram table. Bigrams ending in a
    tail word are listed but not scored, since tasks do not hold their priors in memory.
    """

    RESULT = "n_tokens long, target long, background long, bigram array<long>, times array<int>"

    def __init__(self, models: BigramModels, frequent_bigrams: DataFrame):
        frequent_table = frequent_bigrams.toArrow()
        self.size = models.vocabulary.size
        self.tail_start = models.vocabulary.tail_start
        priors = np.array(
            [
                models.prior(*indexed_counts)
                for indexed_counts in enumerate(models.word_counts)
            ]
        )
        # Within a text, each word occurs equally often as the current and the previous word.
        unseen_losses = np.log2(
            (models.word_counts + models.strengths[:, None]) / priors
        )
        # The extra column is a placeholder for all tail words and contributes no loss.
        self.priors = np.pad(priors, [(0, 0), (0, 1)], constant_values=1)
        self.unseen_losses = np.pad(unseen_losses, [(0, 0), (0, 1)])
        self.frequent = HashIndex(frequent_table["bigram"].to_numpy())
        self.counts = [
            np.append(frequent_table[model].to_numpy(), 0) for model in MODELS
        ]

    def score(self, texts: pa.Array, membership: np.ndarray) -> pa.StructArray:
        bigrams, occurrences = zip(
            *(count_values(_encode_bigrams(words, self.size)) for words in texts)
        )
        text_indices = np.arange(len(texts)).repeat(list(map(len, bigrams)))
        bigrams = np.concatenate(bigrams)
        occurrences = np.concatenate(occurrences)
        words = np.minimum(bigrams % self.size, self.tail_start)
        bigram_indices = self.frequent.places(bigrams)

        starts = text_indices.searchsorted(np.arange(len(texts)))
        losses = []
        for model_idx, counts in enumerate(self.counts):
            other_doc_counts = np.maximum(
                counts[bigram_indices]
                - occurrences * membership[model_idx][text_indices],
                0,
            )
            loss_reduction = _to_fixed_point(
                occurrences
                * np.log2(1 + other_doc_counts / self.priors[model_idx][words])
            )
            unseen_loss = _to_fixed_point(
                occurrences * self.unseen_losses[model_idx][words]
            )
            losses.append(np.add.reduceat(unseen_loss - loss_reduction, starts))

        is_rare = bigram_indices < 0
        n_tokens = np.add.reduceat(occurrences, starts)
        offsets = (
            text_indices[is_rare]
            .searchsorted(np.arange(len(texts) + 1))
            .astype(np.int32)
        )
        rare_arrays = [bigrams[is_rare], occurrences[is_rare].astype(np.int32)]
        return pa.StructArray.from_arrays(
            [
                n_tokens,
                *losses,
                *(pa.ListArray.from_arrays(offsets, values) for values in rare_arrays),
            ],
            ["n_tokens", *MODELS, "bigram", "times"],
        )


def _to_fixed_point(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits / _LOSS_RESOLUTION).astype(np.int64)


def _compute_rare_bigram_corrections(
    doc_bigrams: DataFrame, bigram_counts: DataFrame, models: BigramModels
) -> DataFrame:
    """Return the negative loss corrections for each document's rare bigrams ending in head words."""
    head_counts = models.words.filter(F.col("word") < models.vocabulary.tail_start)
    joined_df = _with_word_counts(
        doc_bigrams.join(bigram_counts, "bigram"), F.broadcast(head_counts), models
    )
    corrections = (
        (-_compute_loss_reduction(models, i)).alias(model)
        for i, model in enumerate(MODELS)
    )
    return joined_df.filter("target_others + background_others > 0").select(
        "doc_id", *corrections
    )


def _compute_tail_losses(
    doc_bigrams: DataFrame, bigram_counts: DataFrame, models: BigramModels
) -> DataFrame:
    """Return the losses for each document's bigrams ending in tail words, whether seen or not."""
    joined_df = doc_bigrams.join(bigram_counts, "bigram", "left").fillna(0, MODELS)

    def compute_loss(model_idx: int) -> Column:
        count = F.col(f"{MODELS[model_idx]}_word")
        unseen_ratio = (count + float(models.strengths[model_idx])) / models.prior(
            model_idx, count
        )
        return (
            _fixed_point_log_loss(unseen_ratio)
            - _compute_loss_reduction(models, model_idx)
        ).alias(MODELS[model_idx])

    losses = map(compute_loss, range(len(MODELS)))
    return _with_word_counts(joined_df, models.words, models).select("doc_id", *losses)


def _with_word_counts(
    doc_bigrams: DataFrame, word_counts: DataFrame, models: BigramModels
) -> DataFrame:
    """Return each document bigram's leave-one-out counts and the counts of its second word."""

    def compute_leave_one_out_count(model: str) -> Column:
        own_count = F.col("times") * F.col(f"in_{model}").cast("int")
        return F.greatest(F.col(model) - own_count, F.lit(0)).alias(f"{model}_others")

    word = (F.col("bigram") % models.vocabulary.size).alias("word")
    counts = word_counts.toDF("word", *(f"{model}_word" for model in MODELS))
    return doc_bigrams.select(
        "doc_id", "times", word, *map(compute_leave_one_out_count, MODELS)
    ).join(counts, "word")


def _compute_loss_reduction(models: BigramModels, model_idx: int) -> Column:
    name = MODELS[model_idx]
    return _fixed_point_log_loss(
        1 + F.col(f"{name}_others") / models.prior(model_idx, F.col(f"{name}_word"))
    )


def _fixed_point_log_loss(ratio: Column) -> Column:
    return F.rint(F.col("times") * F.log2(ratio) / _LOSS_RESOLUTION).cast("long")
