"""Combined risk flags per process, supplier and buyer."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.numbers import sum_amounts, sum_counts
from tenderlens.indicators import awards, watchlists
from tenderlens.operators.combine import lookup, union_all
from tenderlens.sources.scratch import materialize

INPUTS = (PROCESSES, *(watchlist.dataset for watchlist in watchlists.WATCHLISTS))
FLAGS = (
    *(f"flag_{watchlist.name}" for watchlist in watchlists.WATCHLISTS),
    "flag_concentration",
)
PRICE = "monto_precio_base"


def flag_processes(loads: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each awarded process with the eight ``FLAGS``, ``flag_count`` and publication year.

    Watchlists that share a join key are unioned first, so seven watchlists need only two joins.
    """
    awarded_df = awards.filter_awarded(
        awards.get_latest_records(loads[PROCESSES], "fecha_publicacion")
    )
    concentrated_df = (
        awards.aggregate_awards(awarded_df)
        .filter(awards.is_concentrated())
        .select(*awards.AWARD_GROUP_KEYS, F.lit(True).alias("flag_concentration"))
    )
    flagged_df = lookup(
        awarded_df, concentrated_df, *awards.AWARD_GROUP_KEYS, match_nulls=True
    )
    for join_key, watchlist_group in (
        ("nombre_proveedor", watchlists.NAME_LISTS),
        ("id_nit_proveedor", watchlists.ID_LISTS),
    ):
        flagged_df = lookup(
            flagged_df,
            _build_watchlist_flags(loads, watchlist_group, join_key),
            join_key,
        )
    flagged_df = flagged_df.fillna(False, FLAGS).select(
        "id_proceso", *awards.AWARD_GROUP_KEYS, PRICE, *FLAGS
    )
    return flagged_df.withColumn("flag_count", _count_true(map(F.col, FLAGS)))


def build_supplier_profiles(flagged_df: DataFrame) -> DataFrame:
    """Aggregate total and flagged awards and amounts, buyers and risk types per supplier."""
    is_flagged = F.col("flag_count") > 0
    return flagged_df.groupBy("id_nit_proveedor").agg(
        F.count("*").alias("awards"),
        F.count_distinct("id_nit_entidad").alias("buyers"),
        sum_amounts(PRICE).alias("amount"),
        F.count_if(is_flagged).alias("flagged_awards"),
        sum_amounts(F.when(is_flagged, F.col(PRICE))).alias("flagged_amount"),
        _count_true(map(F.bool_or, FLAGS)).alias("risk_kinds"),
    )


def build_buyer_rollup(flagged_df: DataFrame) -> DataFrame:
    """Roll up awarded and flagged processes by buyer and year, by buyer, and overall."""
    is_flagged = F.col("flag_count") > 0
    award_groups_df = flagged_df.groupBy(*awards.AWARD_GROUP_KEYS).agg(
        F.count("*").alias("awards"),
        F.count_if(is_flagged).alias("flagged_awards"),
        F.sum(PRICE).alias("amount"),
        F.sum(F.when(is_flagged, F.col(PRICE))).alias("flagged_amount"),
    )
    award_groups_df = materialize(award_groups_df, "award-groups")
    aggregations = (
        sum_counts("awards").alias("awards"),
        F.count_distinct("id_nit_proveedor").alias("suppliers"),
        sum_counts("flagged_awards").alias("flagged_awards"),
        sum_amounts("amount").alias("amount"),
        sum_amounts("flagged_amount").alias("flagged_amount"),
    )
    buyer_col = "id_nit_entidad"
    year_col = "publication_year"
    level = F.when(F.grouping(year_col) == 1, "buyer").otherwise("buyer_year")
    buyer_totals_df = award_groups_df.groupingSets(
        [[buyer_col, year_col], [buyer_col]], buyer_col, year_col
    ).agg(level.alias("level"), *aggregations)
    # Compute the grand total separately because grouping sets return no rows for empty input.
    grand_total_df = award_groups_df.agg(
        F.lit("total").alias("level"),
        F.lit(None).alias(buyer_col),
        F.lit(None).alias(year_col),
        *aggregations,
    )
    return union_all([grand_total_df, buyer_totals_df])


def _build_watchlist_flags(
    loads: Mapping[Dataset, DataFrame],
    watchlist_group: Sequence[watchlists.Watchlist],
    join_key: str,
) -> DataFrame:
    flags = [
        F.bool_or(F.col("list_name") == watchlist.name).alias(f"flag_{watchlist.name}")
        for watchlist in watchlist_group
    ]
    return (
        watchlists.union_watchlists(loads, watchlist_group)
        .groupBy(F.col("match_value").alias(join_key))
        .agg(*flags)
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, (condition.cast("int") for condition in conditions))
