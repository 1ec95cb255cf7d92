"""Aggregations that compute each indicator's ``hits``, affected ``contracts`` and ``amount``.

Rules that count row pairs pre-aggregate both sides to counts per key and multiply them, which
avoids join fan-out when both sides have duplicate keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import (
    contract_serial,
    is_valid_supplier_id,
    process_serial,
)
from tenderlens.functions.numbers import (
    AMOUNT_TYPE,
    is_numerically_less,
    sum_amounts,
    sum_counts,
)
from tenderlens.indicators import awards
from tenderlens.indicators.watchlists import Watchlist
from tenderlens.operators.combine import lookup
from tenderlens.operators.dedupe import keep_max_by

PRICE_COLUMN = "monto_precio_base"


def concentration(current: DataFrame) -> DataFrame:
    """Count buyer-supplier-year groups with three or more awards; ``total`` counts all groups."""
    is_flagged = awards.is_concentrated()
    return awards.aggregate_awards(awards.filter_awarded(current)).agg(
        F.count_if(is_flagged).alias("hits"),
        sum_counts(F.when(is_flagged, F.col("awards"))).alias("contracts"),
        sum_amounts(F.when(is_flagged, F.col("amount"))).alias("amount"),
        F.count("*").alias("total"),
    )


def costly_offers(current: DataFrame, offers: DataFrame) -> DataFrame:
    """Count portfolios awarded above a competitor's best bid, out of all process-offer pairs."""
    is_flagged = awards.is_costly()
    return awards.join_awards_to_best_bids(current, offers).agg(
        F.count_if(is_flagged).alias("hits"),
        F.count_if(is_flagged).alias("contracts"),
        sum_amounts(F.when(is_flagged, F.col(f"award.{PRICE_COLUMN}"))).alias("amount"),
        sum_counts("pairs").alias("total"),
    )


def delivery_shortfalls(processes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count shortfalls once per distinct award of their contract, and sum the distinct prices."""
    shortfalls = (
        deliveries.filter(
            is_numerically_less(F.col("cant_recibida"), F.col("cant_recibir"))
        )
        .groupBy(contract_serial().alias("serial"))
        .agg(F.count("*").alias("short_rows"))
    )
    contracts = processes.filter(is_valid_supplier_id()).select(
        process_serial().alias("serial"),
        "id_proceso",
        "id_nit_proveedor",
        PRICE_COLUMN,
        "nombre_contrato",
    )
    return (
        lookup(contracts, shortfalls, "serial", how="inner")
        .distinct()
        .agg(
            sum_counts("short_rows").alias("hits"),
            F.count_distinct("serial").alias("contracts"),
            F.sum_distinct(PRICE_COLUMN).try_cast(AMOUNT_TYPE).alias("amount"),
        )
    )


@dataclass(frozen=True)
class WatchlistMatch:
    """A measure that joins suppliers to a watchlist and aggregates the matches.

    ``candidates`` prepares the process side for a given join key, and ``tallies`` returns
    the aggregate expressions for hits, contracts and amount. If ``distinct_list`` is set,
    duplicate watchlist entries count once.
    """

    watchlist: Watchlist
    candidates: Callable[[DataFrame, str], DataFrame]
    tallies: Callable[[], tuple[Column, Column, Column]]
    distinct_list: bool = False

    def __call__(
        self, processes: DataFrame, watchlist_df: DataFrame, *group_columns: str
    ) -> DataFrame:
        """Aggregate matches by any watchlist ``group_columns``, omitting groups with no match."""
        join_key = (
            "id_nit_proveedor" if self.watchlist.kind == "id" else "nombre_proveedor"
        )
        candidates = self.candidates(processes, join_key).withColumnRenamed(
            join_key, "match_value"
        )
        entries = self.watchlist.entries(watchlist_df, *group_columns)
        if self.distinct_list:
            entries = entries.withColumn("entries", F.lit(1))
        hits, contracts, amount = self.tallies()
        return (
            lookup(candidates, entries, "match_value", how="inner")
            .groupBy(*group_columns)
            .agg(
                hits.alias("hits"), contracts.alias("contracts"), amount.alias("amount")
            )
        )


def match_latest_award_per_supplier(watchlist: Watchlist) -> WatchlistMatch:
    """Count each matched supplier once, using the price of its latest process record."""
    return WatchlistMatch(
        watchlist,
        lambda df, key: keep_max_by(
            df, [key], ["fecha_actualizacion", PRICE_COLUMN, "id_proceso"]
        ),
        lambda: (F.count("*"), F.count("id_proceso"), sum_amounts(PRICE_COLUMN)),
    )


def match_award_entry_pairs(watchlist: Watchlist) -> WatchlistMatch:
    """Count every matching (process, watchlist row) pair, so a person listed twice counts twice."""

    def build_aggregates() -> tuple[Column, Column, Column]:
        pair_count = sum_counts(F.col("awards") * F.col("entries"))
        return pair_count, pair_count, sum_amounts(F.col("prices") * F.col("entries"))

    def aggregate_by_supplier(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count("*").alias("awards"), F.sum(PRICE_COLUMN).alias("prices")
        )

    return WatchlistMatch(watchlist, aggregate_by_supplier, build_aggregates)


def match_distinct_suppliers(watchlist: Watchlist) -> WatchlistMatch:
    """Count distinct matched suppliers and their portfolios, and sum the prices of all matches."""
    return WatchlistMatch(
        watchlist,
        lambda df, key: df.select(key, "id_portafolio", PRICE_COLUMN),
        lambda: (
            F.count_distinct("match_value"),
            F.count_distinct("id_portafolio"),
            sum_amounts(PRICE_COLUMN),
        ),
    )
