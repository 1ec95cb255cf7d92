"""Graph analysis of companies connected through their legal representatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import NOT_DEFINED
from tenderlens.functions.numbers import sum_amounts
from tenderlens.indicators import awards
from tenderlens.operators.combine import lookup
from tenderlens.operators.graph import connected_components, find_nearest_sources


def build_representation_edges(registry: DataFrame) -> DataFrame:
    """Build an edge for each registry row that has both a company id and a representative id."""
    company = F.col("id_nit_empresa")
    representative = F.col("id_nit_rep_leg")
    valid_rows = registry.filter(
        (company != NOT_DEFINED) & (representative != NOT_DEFINED)
    )
    return valid_rows.select(company.alias("node"), representative.alias("neighbour"))


def find_company_groups(registry: DataFrame) -> DataFrame:
    """Group companies and persons into connected components, each labelled by its minimum id."""
    components = connected_components(build_representation_edges(registry))
    return components.select("node", "component", "size").toDF(
        "party_id", "group_id", "group_size"
    )


def find_group_concentration(processes: DataFrame, registry: DataFrame) -> DataFrame:
    """Find buyers with three or more awards in a year across multiple members of a company group.

    A case is ``hidden`` if no member reaches three alone, so the concentration indicator misses it.
    """
    awarded = awards.filter_awarded(
        awards.get_latest_records(processes, "fecha_publicacion")
    )
    members = find_company_groups(registry).withColumnRenamed(
        "party_id", "id_nit_proveedor"
    )
    return (
        lookup(
            awards.aggregate_awards(awarded), members, "id_nit_proveedor", how="inner"
        )
        .groupBy("id_nit_entidad", "group_id", "publication_year")
        .agg(
            F.count("*").alias("suppliers"),
            F.sum("awards").alias("awards"),
            sum_amounts("amount").alias("amount"),
            F.bool_and(~awards.is_concentrated()).alias("hidden"),
        )
        .filter(awards.is_concentrated() & (F.col("suppliers") > 1))
    )


def compute_hops_to_cancelled_contractor(
    registry: DataFrame, cancelled: DataFrame
) -> DataFrame:
    """Compute each party's shortest-path distance to a supplier with a cancelled contract."""
    sources = cancelled.select(F.col("id_proveedor").alias("node"))
    distances = find_nearest_sources(build_representation_edges(registry), sources)
    return distances.select("node", "hops", "source").toDF(
        "party_id", "hops", "nearest_source"
    )
