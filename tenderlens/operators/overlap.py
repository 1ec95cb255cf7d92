"""Find member pairs that share multiple groups without self-joining the largest groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.combine import lookup
from tenderlens.operators.dedupe import keep_first
from tenderlens.sources.scratch import materialize

MEMBERS_PER_BLOCK = 1_000


def find_co_occurring_pairs(
    memberships: DataFrame, min_shared: int, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return all member pairs with at least ``min_shared`` (two or more) groups in common.

    ``memberships`` has one row per ``group`` and ``member`` with a boolean ``marked``, and is
    read several times. The result has ``member_a`` < ``member_b``, the number of ``shared``
    groups, and the number of those in which each member is marked (``marked_a``, ``marked_b``).

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each member's ``min_shared - 1``
    largest groups are excluded from candidate generation, since a qualifying pair must still
    co-occur in a remaining group. The excluded groups are then looked up for each candidate.
    Counts are exact, and a single large group generates no pairs by itself.
    """
    sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    eligible = (
        memberships.groupBy("member").count().filter(F.col("count") >= min_shared)
    )
    with_sizes = lookup(
        lookup(memberships, eligible, "member", how="left_semi"),
        sizes,
        "group",
        how="inner",
    )
    entries = materialize(
        with_sizes.select("member", F.struct("size", "group", "marked").alias("entry")),
        "memberships",
    )
    largest = keep_first(entries, ["member"], [F.desc("entry")], count=min_shared - 1)
    excluded = largest.groupBy("member").agg(
        F.sort_array(F.collect_list("entry")).alias("aside")
    )
    remaining = lookup(entries, excluded, "member", how="inner").filter(
        F.col("entry") < F.col("aside")[0]
    )
    remaining = remaining.select("member", "entry.group", "entry.marked", "aside")
    candidates = _count_co_occurrences(materialize(remaining, "remaining"), block_size)
    return _normalize_pair_order(
        _add_excluded_group_counts(candidates, memberships).filter(
            F.col("shared") >= min_shared
        )
    )


def _count_co_occurrences(remaining: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences per pair, splitting large groups into blocks for parallelism.

    ``early`` is the member whose smallest excluded group sorts first, so any shared group not
    counted here must be among that member's excluded groups.
    """
    large_groups = (
        remaining.groupBy("group")
        .agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    replicated = lookup(remaining, large_groups, "group").select(
        "group",
        F.pmod(F.hash("member"), num_blocks).alias("own_block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other_block"),
        "member",
        "marked",
        "aside",
    )
    left = replicated.toDF("group", "row", "column", "early", "early_marked", "aside")
    right = replicated.toDF(
        "group", "column", "row", "late", "late_marked", "late_aside"
    )
    return (
        left.hint("merge")
        .join(right, ["group", "row", "column"])
        .filter(
            _member_sort_key("aside", "early") < _member_sort_key("late_aside", "late")
        )
        .groupBy("early", "late", "aside")
        .agg(
            F.count("*").alias("shared"),
            F.count_if("early_marked").alias("early_marks"),
            F.count_if("late_marked").alias("late_marks"),
        )
    )


def _member_sort_key(excluded: str, member: str) -> Column:
    first = F.col(excluded)[0]
    return F.struct(
        first["size"].alias("size"),
        first["group"].alias("group"),
        F.col(member).alias("member"),
    )


def _add_excluded_group_counts(
    candidates: DataFrame, memberships: DataFrame
) -> DataFrame:
    probes = candidates.select("*", F.inline("aside")).drop("aside")
    lookup_df = memberships.select("group", "member", "marked").toDF(
        "group", "late", "late_marked"
    )
    is_shared = F.col("late_marked").isNotNull()
    return (
        lookup(probes, lookup_df, "late", "group")
        .groupBy("early", "late")
        .agg(
            (F.max("shared") + F.count_if(is_shared)).alias("shared"),
            (F.max("early_marks") + F.count_if(is_shared & F.col("marked"))).alias(
                "early_marks"
            ),
            (F.max("late_marks") + F.count_if("late_marked")).alias("late_marks"),
        )
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    in_order = F.col("early") < F.col("late")
    early_marks = F.col("early_marks")
    late_marks = F.col("late_marks")
    return pairs.select(
        F.least("early", "late").alias("member_a"),
        F.greatest("early", "late").alias("member_b"),
        "shared",
        F.when(in_order, early_marks).otherwise(late_marks).alias("marked_a"),
        F.when(in_order, late_marks).otherwise(early_marks).alias("marked_b"),
    )
