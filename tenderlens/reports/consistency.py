"""Consistency checks of the exports and the event stream against the published processes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import (
    CANCELLED_CONTRACTS,
    DELIVERIES,
    OFFERS,
    PROCESSES,
    SANCTIONS,
)
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.identifiers import (
    contract_serial,
    is_valid_supplier_id,
    process_serial,
    extract_purchase_number,
)
from tenderlens.functions.numbers import sum_counts
from tenderlens.operators.combine import lookup, union_all
from tenderlens.operators.dedupe import keep_first
from tenderlens.session import run_each
from tenderlens.sources.scratch import materialize

# Each dataset's foreign key and the key it references in the processes dataset.
JOIN_KEYS = {
    OFFERS: lambda: (F.col("id_proceso_compra"), F.col("id_portafolio")),
    CANCELLED_CONTRACTS: lambda: (F.col("id_proceso_compra"), F.col("id_portafolio")),
    SANCTIONS: lambda: (F.col("id_proceso"), F.col("id_proceso")),
    DELIVERIES: lambda: (contract_serial(), process_serial()),
}
_PARTY_COLUMNS = ("id_nit_entidad", "id_nit_proveedor")


def check_referential_integrity(
    inputs: Mapping[Dataset, DataFrame], orphans_dir: str
) -> DataFrame:
    """Count each dataset's rows by whether they reference zero, one or multiple processes.

    A high orphan count suggests an incomplete export. Full orphan rows are written to a new Parquet
    directory per dataset under ``orphans_dir``. Only distinct foreign keys are joined to processes.
    """

    def check_dataset(dataset: Dataset) -> DataFrame:
        foreign_key, parent_key = JOIN_KEYS[dataset]()
        df = inputs[dataset].withColumn("link", foreign_key)
        process_id = F.struct("id_proceso")
        parents = inputs[PROCESSES].groupBy(parent_key.alias("link"))
        parents = parents.agg((F.min(process_id) != F.max(process_id)).alias("several"))
        key_counts = materialize(
            df.groupBy("link").count().join(parents, "link", "left"), "links"
        )
        is_orphan = F.isnotnull("link") & F.isnull("several")
        orphans = lookup(df, key_counts.filter(is_orphan), "link", how="left_semi")
        orphans.drop("link").write.parquet(f"{orphans_dir}/{dataset.name}")

        filters = {
            "total_rows": F.lit(True),
            "keyless_rows": F.isnull("link"),
            "orphan_rows": is_orphan,
            "linked_rows": ~F.col("several"),
            "ambiguous_rows": F.col("several"),
        }
        return key_counts.agg(
            F.lit(dataset.name).alias("dataset"),
            *(
                sum_counts(F.when(filters[name], F.col("count"))).alias(name)
                for name in filters
            ),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return union_all(run_each(inputs[PROCESSES].sparkSession, check_dataset, JOIN_KEYS))


def reconcile_contracts(events: DataFrame, processes: DataFrame) -> DataFrame:
    """Check whether each contract's first event matches a published award that covers its amount.

    Purchase, buyer and supplier are matched in order against all process versions and lots.
    ``verdict`` reports the first mismatch: ``unknown_purchase``, ``other_buyer`` or ``no_award``.
    Otherwise it is ``confirmed``, and the amount is compared with the largest matching award.
    """
    join_keys = [
        extract_purchase_number("id_portafolio").alias("purchase"),
        *(
            F.when(is_valid_supplier_id(party), F.col(party)).alias(party)
            for party in _PARTY_COLUMNS
        ),
    ]
    awards = processes.groupBy(*join_keys).agg(
        F.max("monto_total_adjudicado").alias("awarded_amount")
    )
    awards = materialize(awards.dropna(subset="purchase"), "awards")

    valid_events = events.dropna(subset="id_no_contrato")
    valid_events = valid_events.select(
        "id_no_contrato", "sequence_no", "monto_contrato", *join_keys
    )
    contracts = keep_first(valid_events, ["id_no_contrato"], [F.asc("sequence_no")])
    partial_keys = {
        "has_purchase": ["purchase"],
        "has_buyer": ["purchase", "id_nit_entidad"],
    }
    for name, columns in partial_keys.items():
        contracts = lookup(
            contracts, awards.select(*columns, _flag(name)).distinct(), *columns
        )
    contracts = lookup(
        contracts, awards.select("*", _flag("has_award")), "purchase", *_PARTY_COLUMNS
    )
    verdict = (
        F.when(F.col("has_award"), "confirmed")
        .when(F.col("has_buyer"), "no_award")
        .when(F.col("has_purchase"), "other_buyer")
        .otherwise("unknown_purchase")
    )
    return contracts.select(
        "id_no_contrato",
        verdict.alias("verdict"),
        "monto_contrato",
        "awarded_amount",
        (F.col("monto_contrato") > F.col("awarded_amount")).alias("exceeds_award"),
    )


def _flag(name: str) -> Column:
    return F.lit(True).alias(name)
