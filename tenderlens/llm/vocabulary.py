"""Encoding of tokens as word ids, using a vocabulary that grows with the corpus.

Tasks hold only the most frequent words (the head) in memory, since those keys would skew a join.
All other tokens are joined with the tail table, so the head size does not affect which words are
in the vocabulary.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenderlens.llm.arrays import HashIndex, count_values
from tenderlens.llm.rows import get_top_k_by_weight
from tenderlens.llm.texts import token_hashes
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import materialize, scratch_folder, temporary_scratch

HEAD_WORDS = 50_000
MIN_WORD_COUNT = 2

BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
# Tail ids are interleaved across this many buckets, so no single task has to sort the whole tail.
_WORD_ID_BUCKETS = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A ``head`` of frequent token hashes and a ``tail`` mapping each other ``token`` to a ``word``.

    ``n_words`` includes the text boundary and the unknown word. All word ids are below ``size``.
    """

    head: np.ndarray
    tail: DataFrame
    n_words: int
    size: int

    @property
    def tail_start(self) -> int:
        return _FIRST_WORD + len(self.head)

    @contextmanager
    def numbered(self, texts: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows with ``text`` replaced by ``words``, materialized until the context exits."""
        spark = texts.sparkSession
        other_cols = texts.drop("text").columns
        folder = scratch_folder(spark, "numbered")
        with temporary_scratch(spark):
            row_id = F.monotonically_increasing_id().alias("row")
            staged = texts.select(
                *other_cols,
                row_id,
                _encode_with_local_ids(self.head, F.col("text")).alias("draft"),
            )
            staged = materialize(staged.select(*other_cols, "row", "draft.*"), "drafts")

            tokens = staged.select(
                "row", F.posexplode("tokens").alias("place", "token")
            )
            matches = tokens.join(self.tail, "token").select("row", "place", "word")
            matches = matches.repartition("row").groupBy("row")
            matches = matches.agg(
                F.flatten(F.collect_list(F.array("place", "word"))).alias("found")
            )

            joined = staged.join(materialize(matches, "found"), "row", "left")
            word_ids = _resolve_tail_ids(
                self.tail_start, F.col("words"), F.coalesce("found", F.array())
            )
            encoded = joined.select(*other_cols, word_ids.alias("words"))
            encoded.write.parquet(folder)
        try:
            yield spark.read.schema(encoded.schema).parquet(folder)
        finally:
            HadoopFileSystem(spark).discard(folder)


def build_vocabulary(texts: DataFrame, head_words: int = HEAD_WORDS) -> Vocabulary:
    """Build a vocabulary of tokens seen at least twice; the top ``head_words`` form the head."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = np.concatenate(
                [token_hashes(text.as_py()) for text in batch.column(0)]
            )
            yield pa.record_batch([*count_values(tokens)], ["token", "times"])

    counts = texts.select("text").mapInArrow(count_tokens, "token long, times long")
    totals = counts.groupBy("token").agg(F.sum("times").alias("times"))
    vocab_tokens = materialize(totals.filter(F.col("times") >= MIN_WORD_COUNT), "words")
    head = (
        get_top_k_by_weight(vocab_tokens, F.col("times"), head_words, "token")
        .select("token")
        .toArrow()
    )
    tail_start = _FIRST_WORD + len(head)

    tail_tokens = vocab_tokens.join(
        F.broadcast(texts.sparkSession.createDataFrame(head)), "token", "left_anti"
    )
    bucket = F.pmod(F.xxhash64("token"), F.lit(_WORD_ID_BUCKETS))
    rank = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("token")).cast("long")
        - 1
    )
    word_id = (tail_start + rank * _WORD_ID_BUCKETS + bucket).alias("word")
    tail = materialize(tail_tokens.select("token", word_id), "tail")
    n_tail, size = tail.agg(
        F.count("*"), F.coalesce(F.max("word") + 1, F.lit(tail_start))
    ).first()
    # Bigram counting packs two word ids and two flags into one signed 64-bit integer.
    if size**2 > 2**61:
        raise OverflowError(
            f"the bigrams of {size} words cannot be numbered in 61 bits"
        )
    return Vocabulary(head["token"].to_numpy(), tail, tail_start + n_tail, size)


def decode_word_ids(encoded: pa.Scalar) -> np.ndarray:
    return np.frombuffer(encoded.as_py(), "<u4").astype(np.int64)


def _encode_word_ids(word_ids: np.ndarray) -> bytes:
    return word_ids.astype("<u4").tobytes()


def _encode_with_local_ids(head: np.ndarray, text: Column) -> Column:
    """Encode a text as ``words``, giving its distinct non-head ``tokens`` local ids after the head."""
    head_index = HashIndex(head)
    tail_start = _FIRST_WORD + len(head)

    @F.arrow_udf("words binary, tokens array<long>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded_texts, token_lists = [], []
        for hashes in (token_hashes(text.as_py()) for text in texts):
            word_ids = head_index.places(hashes) + _FIRST_WORD
            not_in_head = word_ids == _UNKNOWN
            tokens, local_ids = np.unique(hashes[not_in_head], return_inverse=True)
            word_ids[not_in_head] = tail_start + local_ids
            encoded_texts.append(_encode_word_ids(word_ids))
            token_lists.append(tokens)
        columns = [
            pa.array(encoded_texts, pa.binary()),
            pa.array(token_lists, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "tokens"])

    return encode_batch(text)


def _resolve_tail_ids(tail_start: int, encoded: Column, matches: Column) -> Column:
    """Replace local ids with vocabulary ids, mapping unmatched tokens to the unknown word.

    ``matches`` is a flattened array of (local token index, word id) pairs.
    """

    def resolve_row(encoded: pa.Scalar, matches: pa.ListScalar) -> bytes:
        word_ids = decode_word_ids(encoded)
        pairs = matches.values.to_numpy()
        not_in_head = word_ids >= tail_start
        local_to_global = np.full(np.count_nonzero(not_in_head), _UNKNOWN)
        local_to_global[pairs[::2]] = pairs[1::2]
        word_ids[not_in_head] = local_to_global[word_ids[not_in_head] - tail_start]
        return _encode_word_ids(word_ids)

    @F.arrow_udf("binary")
    def resolve_batch(encoded_texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array(list(map(resolve_row, encoded_texts, matches)), pa.binary())

    return resolve_batch(encoded, matches)
