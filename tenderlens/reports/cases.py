"""Case-level reports for drilling down into indicator counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN
from tenderlens.functions.dates import to_utc_date
from tenderlens.functions.identifiers import (
    contract_serial,
    is_valid_supplier_id,
    process_serial,
)
from tenderlens.functions.numbers import AMOUNT_TYPE, to_amount, sum_amounts
from tenderlens.indicators import awards
from tenderlens.indicators.watchlists import (
    REGISTRY_IDS,
    explode_distinct_values,
    is_cancelled_registration,
)
from tenderlens.operators.combine import lookup
from tenderlens.operators.dedupe import keep_first
from tenderlens.operators.intervals import join_covering_periods

SUPPLIER = "id_nit_proveedor"


def find_costly_offer_cases(processes: DataFrame, offers: DataFrame) -> DataFrame:
    """Return awards above a competitor's lowest bid, with the potential savings as ``excess``."""
    latest = awards.get_latest_records(processes, "monto_total_adjudicado")
    excess = F.col("award.monto_total_adjudicado") - F.col("bid.monto_oferta")
    return (
        awards.join_awards_to_best_bids(latest, offers)
        .filter(awards.is_costly())
        .select(
            "id_portafolio",
            "award.id_proceso",
            "award.id_nit_entidad",
            F.col(f"award.{SUPPLIER}").alias("winner_id"),
            F.col(f"bid.{SUPPLIER}").alias("bidder_id"),
            "bid.id_oferta",
            "award.monto_total_adjudicado",
            "bid.monto_oferta",
            excess.try_cast(AMOUNT_TYPE).alias("excess"),
        )
    )


def find_inactive_supplier_cases(
    processes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return processes won under a cancelled registration, flagging those published afterwards."""
    by_nit, by_identification = (
        F.bool_or(F.col(SUPPLIER).eqNullSafe(F.col(column))) for column in REGISTRY_IDS
    )
    matched_by = (
        F.when(~by_identification, "nit")
        .when(~by_nit, "identification")
        .otherwise("both")
    )
    cancellations = (
        registry.filter(is_cancelled_registration())
        .select(
            *REGISTRY_IDS,
            "fecha_cancelacion",
            explode_distinct_values(*REGISTRY_IDS).alias(SUPPLIER),
        )
        .groupBy(SUPPLIER)
        .agg(
            matched_by.alias("matched_by"),
            F.max("fecha_cancelacion").alias("fecha_cancelacion"),
        )
    )
    latest = awards.get_latest_records(processes, "fecha_publicacion")
    return lookup(latest, cancellations, SUPPLIER, how="inner").select(
        "id_proceso",
        SUPPLIER,
        "matched_by",
        "fecha_publicacion",
        "fecha_cancelacion",
        (F.col("fecha_publicacion") > F.col("fecha_cancelacion")).alias(
            "published_after"
        ),
        "monto_precio_base",
    )


def find_delivery_shortfall_cases(
    deliveries: DataFrame, processes: DataFrame
) -> DataFrame:
    """Return under-delivered contracts with the missing quantity and, if known, the supplier."""
    missing = F.col("missing")
    shortfalls = (
        deliveries.filter(F.col("id_contrato").isNotNull())
        .withColumn(
            "missing",
            to_amount(F.col("cant_recibir")) - to_amount(F.col("cant_recibida")),
        )
        .groupBy("id_contrato")
        .agg(
            F.count("*").alias("delivery_rows"),
            F.count_if(missing > 0).alias("short_rows"),
            sum_amounts(F.when(missing > 0, missing)).alias("missing_quantity"),
        )
        .filter(F.col("short_rows") > 0)
    )
    owners = get_contract_owners(awards.get_latest_records(processes, SUPPLIER))
    return lookup(
        shortfalls.withColumn("serial", contract_serial()), owners, "serial"
    ).drop("serial")


def summarize_delivery_delays(deliveries: DataFrame, processes: DataFrame) -> DataFrame:
    """Aggregate late counts and days late per supplier for deliveries due before the snapshot date.

    A delivery is unconfirmed if its date is null or after the snapshot date. Deliveries that
    cannot be matched to a supplier are grouped under null.
    """
    due = to_utc_date("fecha_entrega_esperada")
    delivered = to_utc_date("fecha_entrega_real")
    delay = F.when(delivered <= F.col(SNAPSHOT_DATE_COLUMN), F.datediff(delivered, due))
    contract_delays = (
        deliveries.filter(due < F.col(SNAPSHOT_DATE_COLUMN))
        .select("id_contrato", delay.alias("delay"))
        .withColumn("days_late", F.when(F.col("delay") > 0, F.col("delay")))
        .groupBy("id_contrato")
        .agg(
            F.count("*").alias("due_rows"),
            F.count_if(F.isnull("delay")).alias("unconfirmed_rows"),
            F.count("days_late").alias("late_rows"),
            F.sum("days_late").alias("days_late"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    owners = get_contract_owners(awards.get_latest_records(processes, SUPPLIER)).filter(
        is_valid_supplier_id()
    )
    return (
        lookup(
            contract_delays.withColumn("serial", contract_serial()), owners, "serial"
        )
        .groupBy(SUPPLIER)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("due_rows", "unconfirmed_rows", "late_rows")
            ),
            F.count(F.when(F.col("late_rows") > 0, F.col("id_contrato"))).alias(
                "late_contracts"
            ),
            F.try_divide(F.sum("days_late"), F.sum("late_rows")).alias(
                "mean_days_late"
            ),
            F.max("max_days_late").alias("max_days_late"),
        )
    )


def get_contract_owners(latest_processes: DataFrame) -> DataFrame:
    """Map each contract ``serial`` to its process and supplier, keeping the lowest process id."""
    serials = latest_processes.select(
        process_serial().alias("serial"), "id_proceso", SUPPLIER
    )
    return keep_first(
        serials.dropna(subset="serial"), ["serial"], [F.asc("id_proceso")]
    )


def find_unregistered_suppliers(processes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return awarded suppliers that match neither id column of the company registry."""
    winners = (
        awards.get_latest_records(processes, SUPPLIER)
        .filter(is_valid_supplier_id())
        .groupBy(SUPPLIER)
        .agg(
            F.count("*").alias("awards"),
            sum_amounts("monto_precio_base").alias("amount"),
        )
    )
    registered_ids = registry.select(
        explode_distinct_values(*REGISTRY_IDS).alias(SUPPLIER)
    ).distinct()
    return winners.join(registered_ids, SUPPLIER, "left_anti")


def find_awards_during_office(
    processes: DataFrame, exposed_persons: DataFrame
) -> DataFrame:
    """Return processes published while the winner held office as a politically exposed person."""
    terms = exposed_persons.select(
        F.col("id_nit_pep").alias(SUPPLIER),
        to_utc_date("fecha_vinculacion").alias("first_day"),
        to_utc_date("fecha_desvinculacion").alias("last_day"),
    ).distinct()
    latest = awards.get_latest_records(processes, "fecha_publicacion")
    return join_covering_periods(latest, terms, SUPPLIER, "fecha_publicacion").select(
        "id_proceso",
        SUPPLIER,
        "id_nit_entidad",
        "fecha_publicacion",
        "monto_precio_base",
        F.col("periods").alias("terms"),
        F.col("since").alias("in_office_since"),
    )
