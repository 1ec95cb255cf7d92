"""Run the models on a snapshot zone or archive folder, as of the cut date ``day``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import (
    CANCELLED_CONTRACTS,
    DELIVERIES,
    OFFERS,
    PROCESSES,
)
from tenderlens.models.cancellation import score_cancellation_risk
from tenderlens.models.price import estimate_prices
from tenderlens.models.segments import segment_suppliers, aggregate_supplier_behaviour
from tenderlens.sources.loads import open_loads


def cancellation_risk_model(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Predict the cancellation probability of each recent award from historical awards."""
    source = open_loads(spark, folder, day)
    return score_cancellation_risk(
        source.load(PROCESSES), source.load(CANCELLED_CONTRACTS)
    )


def expected_price_model(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Predict the expected price of each recent process from historical processes."""
    return estimate_prices(open_loads(spark, folder, day).load(PROCESSES))


def supplier_segments(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Segment suppliers by behaviour and flag the unusual segments."""
    source = open_loads(spark, folder, day)
    loads = source.loads([PROCESSES, OFFERS, DELIVERIES, CANCELLED_CONTRACTS])
    return segment_suppliers(aggregate_supplier_behaviour(*loads.values()))
