"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every token has a fixed sparse index vector, with two entries of 1 and two of -1 at positions
derived from its hash. A token's word vector is the sum of the index vectors of its neighbours
across the corpus. Tokens are hashed into a fixed number of buckets, so the model size is
independent of the corpus and no token is out of vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlens.llm.arrays import count_values
from tenderlens.llm.texts import to_arrow_binary, token_hashes

HASH_BUCKETS = 2**15
DIMENSIONS = 2**6
POOLED_WIDTH = 2 * DIMENSIONS + 2


def train_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train one unit-length vector per hash bucket on all texts; unused buckets stay zero."""
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((HASH_BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            for text in batch.column(0):
                _accumulate_context_vectors(sums, token_hashes(text.as_py()))
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *sums[used_buckets].T], ["slot", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    partial_sums = docs.select(to_arrow_binary(docs[text_col])).mapInArrow(
        sum_contexts, schema
    )
    used_buckets, *sums = partial_sums.groupBy("slot").sum(*dim_cols).toArrow().columns
    vectors = np.zeros((HASH_BUCKETS, DIMENSIONS), np.float32)
    for dimension, column in enumerate(sums):
        vectors[used_buckets.to_numpy(), dimension] = column.to_numpy()
    # Take the signed square root so the most frequent neighbours do not dominate.
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray | None:
    """Pool a text's word vectors into one feature vector, or return None if it has no tokens.

    The features are, in order: the mean vector, the root mean square with each distinct token
    counted once (lower for repetitive texts), the log token count, and the log fraction of
    distinct tokens.
    """
    buckets, counts = count_values(_bucket_indices(token_hashes(text)))
    if not len(buckets):
        return None
    num_tokens = counts.sum()
    token_vectors = vectors.take(buckets, axis=0)
    mean = counts.astype(np.float32) @ token_vectors / num_tokens
    rms = np.sqrt(np.einsum("ij,ij->j", token_vectors, token_vectors) / num_tokens)
    return np.concatenate(
        [mean, rms, np.log([num_tokens, len(buckets) / num_tokens])], dtype=np.float32
    )


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes & (HASH_BUCKETS - 1)


def _accumulate_context_vectors(sums: np.ndarray, hashes: np.ndarray) -> None:
    """Add both neighbours' index vectors to each token's sum, rotating the previous one by 1."""
    row_offsets = _bucket_indices(hashes) * DIMENSIONS
    for shift, sign in ((32, 1), (40, 1), (48, -1), (56, -1)):
        positions = hashes >> shift
        np.add.at(
            sums.ravel(), row_offsets[:-1] + (positions[1:] & (DIMENSIONS - 1)), sign
        )
        np.add.at(
            sums.ravel(),
            row_offsets[1:] + ((positions[:-1] + 1) & (DIMENSIONS - 1)),
            sign,
        )
