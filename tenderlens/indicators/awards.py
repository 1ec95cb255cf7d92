"""Deduplication, award aggregation and best-bid logic shared by indicators and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import is_valid_supplier_id
from tenderlens.functions.numbers import sum_amounts
from tenderlens.operators.combine import KEY_HASH
from tenderlens.operators.dedupe import group_by_hashed_keys, keep_max_by, min_row_by

# A process is exported once per version and lot. Its latest record is the maximum in this order.
RECENCY_ORDER = (
    "fecha_actualizacion",
    "monto_precio_base",
    "id_nit_proveedor",
    "nombre_proveedor",
    "id_nit_entidad",
    "fecha_publicacion",
    "id_portafolio",
    "monto_total_adjudicado",
)
# The best bid is the first in this order, ascending with nulls last.
BID_ORDER = (
    "monto_oferta",
    "fecha_registro_oferta",
    "id_oferta",
    "id_nit_proveedor",
    "nombre_proveedor",
)
AWARD_GROUP_KEYS = ("id_nit_entidad", "id_nit_proveedor", "publication_year")
# Minimum number of awards from one buyer to one supplier to flag as concentration.
CONCENTRATION_THRESHOLD = 3


def get_recency_columns(last_column: str) -> tuple[str, ...]:
    """Return ``RECENCY_ORDER`` through a job's last input column; later ties cannot affect it."""
    return RECENCY_ORDER[: RECENCY_ORDER.index(last_column) + 1]


def get_latest_records(
    processes: DataFrame, last_column: str, key: str = "id_proceso"
) -> DataFrame:
    """Return the latest row per ``key``, with ``RECENCY_ORDER`` columns through ``last_column``."""
    return keep_max_by(processes, [key], get_recency_columns(last_column))


def filter_awarded(latest_processes: DataFrame) -> DataFrame:
    """Filter to processes with a valid winning supplier and add ``publication_year``."""
    awarded = latest_processes.filter(is_valid_supplier_id())
    return awarded.withColumn("publication_year", F.year("fecha_publicacion"))


def aggregate_awards(awards: DataFrame) -> DataFrame:
    """Compute the ``awards`` count and total ``amount`` per buyer, supplier and year."""
    return awards.groupBy(*AWARD_GROUP_KEYS).agg(
        F.count("*").alias("awards"), sum_amounts("monto_precio_base").alias("amount")
    )


def is_concentrated() -> Column:
    return F.col("awards") >= CONCENTRATION_THRESHOLD


def join_awards_to_best_bids(
    latest_processes: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return each portfolio's first process (``award``), best ``bid`` and ``pairs`` count.

    Both sides are pre-aggregated, so process-offer pairs are counted without join fan-out.
    """
    award_columns = (
        "id_nit_entidad",
        "id_nit_proveedor",
        "nombre_proveedor",
        "monto_precio_base",
        "monto_total_adjudicado",
    )
    awards = group_by_hashed_keys(latest_processes, "id_portafolio").agg(
        min_row_by(["id_proceso"], award_columns).alias("award"),
        F.count("*").alias("processes"),
    )
    grouped_bids = group_by_hashed_keys(
        offers.withColumnRenamed("id_proceso_compra", "id_portafolio"), "id_portafolio"
    )
    best_bids = grouped_bids.agg(
        min_row_by(BID_ORDER).alias("bid"), F.count("*").alias("offers")
    )
    return awards.join(best_bids, [KEY_HASH, "id_portafolio"]).select(
        "id_portafolio",
        "award",
        "bid",
        (F.col("processes") * F.col("offers")).alias("pairs"),
    )


def is_costly() -> Column:
    """Check that the award exceeds the best bid and the bidder is not the winner by ID or name."""
    same_id = F.col("award.id_nit_proveedor") == F.col("bid.id_nit_proveedor")
    same_name = F.col("award.nombre_proveedor") == F.col("bid.nombre_proveedor")
    exceeds_best_bid = F.col("award.monto_total_adjudicado") > F.col("bid.monto_oferta")
    return exceeds_best_bid & ~F.coalesce(same_id | same_name, F.lit(False))
