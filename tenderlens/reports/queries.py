"""Report entry points that read a snapshot zone or an archive as of the snapshot date ``day``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import (
    CANCELLED_CONTRACTS,
    DELIVERIES,
    EXPOSED_PERSONS,
    OFFERS,
    PROCESSES,
    REGISTRY,
)
from tenderlens.indicators.watchlists import NAME_LISTS
from tenderlens.reports import (
    cases,
    competition,
    consistency,
    names,
    networks,
    processes,
    risk,
)
from tenderlens.sources.loads import open_loads
from tenderlens.sources.scratch import scratch_folder


def dedupe_processes(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return the latest record for each process."""
    return processes.deduplicate_processes(
        open_loads(spark, folder, day).load(PROCESSES)
    )


def concentration_ranking(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Rank (buyer, supplier, year) groups with at least three awards by descending award count."""
    return processes.rank_concentration(open_loads(spark, folder, day).load(PROCESSES))


def split_purchases(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find possible split purchases: similar awards to one supplier within a short window."""
    return processes.find_split_purchases(
        open_loads(spark, folder, day).load(PROCESSES)
    )


def approx_price_quantiles(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of base prices per procedure and year."""
    return processes.compute_price_quantiles(
        open_loads(spark, folder, day).load(PROCESSES)
    )


def cancellations_per_representative(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Summarize cancelled contracts by legal representative."""
    cancelled_df = open_loads(spark, folder, day).load(CANCELLED_CONTRACTS)
    return processes.summarize_cancellations_by_representative(cancelled_df)


def offer_ranking(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Rank all bids within each purchase."""
    return competition.rank_offers(open_loads(spark, folder, day).load(OFFERS))


def lowest_offer_per_portfolio(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return the lowest bid for each purchase."""
    return competition.get_lowest_offers(open_loads(spark, folder, day).load(OFFERS))


def single_bid_share(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Compute the share of each buyer's purchases that had a single bidder."""
    return competition.compute_single_bid_share(
        open_loads(spark, folder, day).load(OFFERS)
    )


def approx_supplier_counts(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Estimate the number of distinct bidders per buyer."""
    return competition.estimate_distinct_bidders(
        open_loads(spark, folder, day).load(OFFERS)
    )


def co_bidding_pairs(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find pairs of suppliers that repeatedly bid on the same purchases."""
    source = open_loads(spark, folder, day)
    return competition.find_co_bidding_pairs(
        source.load(OFFERS), source.load(PROCESSES)
    )


def related_bidders(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find competing bidders that share a legal representative."""
    source = open_loads(spark, folder, day)
    return competition.find_related_bidders(source.load(OFFERS), source.load(REGISTRY))


def costly_offer_cases(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find awards for which a lower bid was available."""
    source = open_loads(spark, folder, day)
    return cases.find_costly_offer_cases(source.load(PROCESSES), source.load(OFFERS))


def inactive_supplier_cases(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find processes awarded to suppliers with a cancelled registration."""
    source = open_loads(spark, folder, day)
    return cases.find_inactive_supplier_cases(
        source.load(PROCESSES), source.load(REGISTRY)
    )


def delivery_shortfall_cases(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find contracts with deliveries below the expected quantity."""
    source = open_loads(spark, folder, day)
    return cases.find_delivery_shortfall_cases(
        source.load(DELIVERIES), source.load(PROCESSES)
    )


def supplier_delivery_delays(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Summarize late delivery counts and days late per supplier."""
    source = open_loads(spark, folder, day)
    return cases.summarize_delivery_delays(
        source.load(DELIVERIES), source.load(PROCESSES)
    )


def export_link_report(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    orphans: str | None = None,
) -> DataFrame:
    """Count and write out the orphan rows of four exports, which reference no known process."""
    loads = open_loads(spark, folder, day).loads([PROCESSES, *consistency.JOIN_KEYS])
    return consistency.check_referential_integrity(
        loads, orphans or scratch_folder(spark, "orphans")
    )


def unregistered_suppliers(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find awarded suppliers that are missing from the business registry."""
    source = open_loads(spark, folder, day)
    return cases.find_unregistered_suppliers(
        source.load(PROCESSES), source.load(REGISTRY)
    )


def awards_during_office(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find processes awarded to politically exposed persons while they were in office."""
    source = open_loads(spark, folder, day)
    return cases.find_awards_during_office(
        source.load(PROCESSES), source.load(EXPOSED_PERSONS)
    )


def _load_flagged_processes(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    return risk.flag_processes(open_loads(spark, folder, day).loads(risk.INPUTS))


def process_risk_flags(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Screen every awarded process against the seven watchlists and for concentration."""
    return _load_flagged_processes(spark, folder, day).drop("publication_year")


def supplier_risk_profile(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Aggregate risk flags by supplier."""
    return risk.build_supplier_profiles(_load_flagged_processes(spark, folder, day))


def buyer_risk_rollup(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Aggregate risk flags by buyer and year, with subtotals."""
    return risk.build_buyer_rollup(_load_flagged_processes(spark, folder, day))


def near_name_matches(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find fuzzy matches between awarded supplier names and watchlist names."""
    datasets = [PROCESSES, *(watchlist.dataset for watchlist in NAME_LISTS)]
    return names.find_near_name_matches(open_loads(spark, folder, day).loads(datasets))


def supplier_identity_resolution(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Resolve each supplier's IDs and name variants to one key, including older registry loads."""
    source = open_loads(spark, folder, day)
    loads = source.loads(names.MENTION_COLUMNS_BY_DATASET) | {
        REGISTRY: source.all_loads(REGISTRY)
    }
    return names.resolve_identities(loads)


def company_groups(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find groups of companies connected by legal representatives across all registry loads."""
    return networks.find_company_groups(
        open_loads(spark, folder, day).all_loads(REGISTRY)
    )


def group_concentration(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Find award concentration spread across several companies in the same group."""
    source = open_loads(spark, folder, day)
    return networks.find_group_concentration(
        source.load(PROCESSES), source.all_loads(REGISTRY)
    )


def hops_to_cancelled_contractor(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Compute each party's hop count to the nearest supplier with a cancelled contract."""
    source = open_loads(spark, folder, day)
    registry_df = source.all_loads(REGISTRY)
    cancelled_df = source.load(CANCELLED_CONTRACTS)
    return networks.compute_hops_to_cancelled_contractor(registry_df, cancelled_df)
