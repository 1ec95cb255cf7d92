"""Exact similarity join for strings within a Levenshtein distance of 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.combine import lookup


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose strings differ by at most one insertion, deletion or substitution.

    Adds ``distance`` (0 or 1). The two DataFrames must not share column names.

    Uses symmetric deletion: matching strings become equal after deleting at most one character
    from each, so an equi-join on these variants finds every pair. The number of distinct strings
    per variant is bounded by length and alphabet, not data size. Only hashes are shuffled, and
    the final comparison rejects false positives from collisions. No step is quadratic in string
    length.
    """
    # Prevent a broadcast join: the optimizer cannot estimate the fan-out from the variants.
    candidates = (
        _hash_deletion_variants(left, left_col, "_left")
        .hint("merge")
        .join(_hash_deletion_variants(right, right_col, "_right"), "_variant")
        .select("_left", "_right")
        .distinct()
    )
    left = left.withColumn("_left", F.xxhash64(left_col))
    right = right.withColumn("_right", F.xxhash64(right_col))
    pairs = lookup(
        lookup(left, candidates, "_left", how="inner"), right, "_right", how="inner"
    )
    scored = pairs.withColumn(
        "distance", _bounded_edit_distance(F.col(left_col), F.col(right_col))
    )
    return scored.dropna(subset="distance").drop("_left", "_right")


def _hash_deletion_variants(df: DataFrame, text_col: str, hash_col: str) -> DataFrame:
    """Pair each distinct string's hash with the hashes of its single-character deletion variants.

    A variant's hash is the XOR of its (character, position) hashes, so one running XOR computes
    all of them. The original string is included by deleting an empty sentinel at the end.
    """
    by_hash = df.groupBy(F.xxhash64(text_col).alias(hash_col))
    texts = by_hash.agg(F.collect_set(text_col).alias("_all"))
    # AQE would size partitions for the strings, not the much larger exploded character data.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(num_partitions, hash_col)
    texts = texts.select(hash_col, F.posexplode("_all").alias("_twin", "_text"))
    chars = F.posexplode(F.array_append(F.split("_text", ""), "")).alias(
        "_place", "_character"
    )
    char = F.col("_character")
    position = F.col("_place")
    char_hash, shifted_hash = (
        F.when(char != "", F.xxhash64(char, i)).otherwise(0)
        for i in (position, position - 1)
    )
    window = Window.partitionBy(hash_col, "_twin").orderBy(position)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_xor = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(running_window)
    variant = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_xor)
        .bitwiseXOR(char_hash)
    )
    is_run_end = ~F.lead(char).over(window).eqNullSafe(char)
    return (
        texts.select(hash_col, "_twin", chars)
        .select(hash_col, variant.alias("_variant"), is_run_end.alias("_ends_run"))
        .filter("_ends_run")
        .drop("_ends_run")
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance if it is 0 or 1, otherwise null.

    Finds the first mismatch by binary search, then checks that the remaining suffixes match.
    """
    min_len = F.least(F.length(left), F.length(right))
    start = F.lit(1)

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        candidate_len = F.least(prefix_len + F.pow(2, exponent).cast("int"), min_len)
        is_match = F.substr(left, start, candidate_len) == F.substr(
            right, start, candidate_len
        )
        return F.when(is_match, candidate_len).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        suffixes = [
            F.substr(
                text, prefix_len + 1 + (F.length(text) >= F.length(other)).cast("int")
            )
            for text, other in ((left, right), (right, left))
        ]
        return suffixes[0] == suffixes[1]

    exponents = F.sequence(F.log2(min_len + 1).cast("int"), F.lit(0))
    return F.when(left == right, 0).when(
        F.aggregate(exponents, F.lit(0), extend_prefix, suffixes_match), 1
    )
