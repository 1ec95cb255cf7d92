"""Reports on processes, their prices and their cancellations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import NOT_DEFINED, is_valid_supplier_id
from tenderlens.functions.numbers import AMOUNT_TYPE, sum_amounts
from tenderlens.indicators import awards
from tenderlens.operators.combine import lookup
from tenderlens.operators.dedupe import group_by_hashed_keys, keep_max_by
from tenderlens.operators.ranking import add_global_row_number

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def deduplicate_processes(processes: DataFrame) -> DataFrame:
    """Return the latest record for each process, with its input row count as ``source_rows``."""
    latest = group_by_hashed_keys(processes, "id_proceso").agg(
        F.max(F.struct(*awards.RECENCY_ORDER)).alias("row"),
        F.count("*").alias("source_rows"),
    )
    return latest.select(
        "id_proceso",
        "row.id_portafolio",
        "row.id_nit_entidad",
        "row.id_nit_proveedor",
        "row.nombre_proveedor",
        "row.fecha_publicacion",
        "row.fecha_actualizacion",
        "row.monto_precio_base",
        "row.monto_total_adjudicado",
        "source_rows",
    )


def rank_concentration(processes: DataFrame) -> DataFrame:
    """Rank concentrated (buyer, supplier, year) groups by award count, then by amount."""
    awarded = awards.filter_awarded(
        awards.get_latest_records(processes, "fecha_publicacion")
    )
    groups = awards.aggregate_awards(awarded).filter(awards.is_concentrated())
    order_by = [F.desc("awards"), F.desc_nulls_last("amount")]
    order_by += [F.asc_nulls_last(column) for column in awards.AWARD_GROUP_KEYS]
    return add_global_row_number(groups, order_by).select(
        "position", *awards.AWARD_GROUP_KEYS, "awards", "amount"
    )


def find_split_purchases(processes: DataFrame, window_days: int = 30) -> DataFrame:
    """Find rolling windows with three or more awards for the same buyer, supplier and category.

    Splitting a purchase keeps each part below the threshold for an open tender. ``awards`` and
    ``amount`` cover the ``window_days`` up to and including the row's date. Awards are
    pre-aggregated by day, so a window holds at most one row per calendar day.
    """
    group_keys = ("id_nit_entidad", "id_nit_proveedor", "id_codigo_categoria")
    latest = keep_max_by(
        processes, ["id_proceso"], [*awards.RECENCY_ORDER, "id_codigo_categoria"]
    )
    daily_totals = (
        latest.filter(is_valid_supplier_id())
        .dropna(subset=[*group_keys, "fecha_publicacion"])
        .groupBy(*group_keys, "fecha_publicacion")
        .agg(F.count("*").alias("awards"), F.sum("monto_precio_base").alias("amount"))
    )
    window = Window.partitionBy(*group_keys).orderBy(F.unix_date("fecha_publicacion"))
    window = window.rangeBetween(1 - window_days, Window.currentRow)
    return daily_totals.select(
        *group_keys,
        "fecha_publicacion",
        F.sum("awards").over(window).alias("awards"),
        F.sum("amount").over(window).try_cast(AMOUNT_TYPE).alias("amount"),
    ).filter(awards.is_concentrated())


def compute_price_quantiles(processes: DataFrame) -> DataFrame:
    """Estimate quantiles of positive base prices per procedure and year using mergeable sketches.

    The sketch stores doubles, which cannot represent every price exactly, so a second pass maps
    each estimate back to the original decimal price.
    """
    group_keys = ("tipo_contratacion", "publication_year")
    price = F.col("monto_precio_base")
    positive_prices = processes.filter(price > 0).select(
        "tipo_contratacion",
        F.year("fecha_publicacion").alias("publication_year"),
        price,
        price.cast("double").alias("rough"),
    )
    estimates = positive_prices.groupBy(*group_keys).agg(
        F.percentile_approx("rough", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        )
    )
    exact_price_aggs = [
        F.max(F.when(F.col("rough") == F.col("estimates")[index], price)).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup(positive_prices, estimates, *group_keys, match_nulls=True)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("price_rows"), *exact_price_aggs)
    )


def summarize_cancellations_by_representative(cancelled: DataFrame) -> DataFrame:
    """Aggregate cancelled contracts, suppliers and amounts per known legal representative."""
    supplier_id = F.when(F.col("id_proveedor") != NOT_DEFINED, F.col("id_proveedor"))
    return (
        cancelled.filter(F.col("id_nit_rep_legal") != NOT_DEFINED)
        .groupBy("id_nit_rep_legal")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id_contrato").alias("contracts"),
            F.count_distinct(supplier_id).alias("suppliers"),
            sum_amounts("monto_contrato").alias("amount"),
            F.sum_distinct("monto_contrato")
            .try_cast(AMOUNT_TYPE)
            .alias("distinct_amount"),
            F.max("fecha_firma").alias("last_signed"),
        )
    )
