"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlens.llm.hamming import find_hamming_edges
from tenderlens.llm.rows import deduplicate_by_keys
from tenderlens.llm.texts import blocks, apply_text_udf
from tenderlens.operators.combine import lookup
from tenderlens.operators.graph import connected_components
from tenderlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as one shingle. A null or blank text has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words), text, "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Exact duplicates share a fingerprint and are searched once. Texts are never
    truncated, and null and blank texts are linked like any other. Duplicate rows produce duplicate
    results, and ``component_id`` is null only if every id in the group is null. Empty input returns
    no rows, and other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, preserving all columns."""
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical = grouped.filter(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    )
    key_cols = [F.xxhash64(docs[text_col]), docs[id_col]]
    return deduplicate_by_keys(
        docs, key_cols, canonical.select("text_hash", "doc_id").distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Attach each group's canonical row as ``first``; ``text_hash`` breaks ties on equal ids."""
    fingerprints = docs.select(
        docs[id_col].alias("doc_id"),
        F.xxhash64(docs[text_col]).alias("text_hash"),
        compute_simhash(docs[text_col], shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    components = connected_components(find_hamming_edges(fingerprints, max_distance))
    component_lookup = components.select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = lookup(
        fingerprints, materialize(component_lookup, "components"), "fingerprint"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    canonical = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    return lookup(members, canonical, "component")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int(
            np.uint64(xxh64_intdigest(b" ".join(words), HASH_SEED)).view(np.int64)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
