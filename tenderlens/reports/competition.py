"""Competition metrics and bid-rigging signals for purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import NOT_DEFINED, is_valid_supplier_id
from tenderlens.functions.numbers import AMOUNT_TYPE, sum_counts
from tenderlens.indicators.awards import BID_ORDER
from tenderlens.indicators.watchlists import REGISTRY_IDS, explode_distinct_values
from tenderlens.operators.combine import lookup
from tenderlens.operators.dedupe import group_by_hashed_keys, min_row_by
from tenderlens.operators.overlap import find_co_occurring_pairs
from tenderlens.operators.ranking import add_group_row_number
from tenderlens.sources.scratch import materialize, materialize_if_any

PURCHASE = "id_proceso_compra"
BIDDER = "id_nit_proveedor"
REPRESENTATIVE = "id_nit_rep_leg"
BID_COLUMNS = (
    "id_oferta",
    BIDDER,
    "nombre_proveedor",
    "fecha_registro_oferta",
    "monto_oferta",
)
# Sketches keep 2**14 hashes: exact up to that many bidders, within about 1% beyond.
SKETCH_BITS = 14
REPRESENTATIVE_SKEW_THRESHOLD = 20


def _filter_valid_bids(offers: DataFrame) -> DataFrame:
    return offers.filter(F.col(PURCHASE).isNotNull() & is_valid_supplier_id())


def rank_offers(offers: DataFrame) -> DataFrame:
    """Rank bids within each purchase and compute their difference from the lowest bid."""
    bids = offers.filter(F.col(PURCHASE).isNotNull()).select(PURCHASE, *BID_COLUMNS)
    order_by = [F.asc_nulls_last(column) for column in BID_ORDER]
    ranked = add_group_row_number(
        bids, [PURCHASE], order_by, {"lowest": F.min("monto_oferta")}
    )
    return ranked.select(
        PURCHASE,
        F.col("position").cast("int"),
        *BID_COLUMNS,
        (F.col("monto_oferta") - F.col("lowest"))
        .try_cast(AMOUNT_TYPE)
        .alias("above_lowest"),
    )


def get_lowest_offers(offers: DataFrame) -> DataFrame:
    """Return the lowest bid per purchase, with counts of offer rows and valid bidders."""
    per_bidder = group_by_hashed_keys(
        offers.filter(F.col(PURCHASE).isNotNull()), PURCHASE, BIDDER
    ).agg(min_row_by(BID_ORDER).alias("bid"), F.count("*").alias("offer_rows"))
    per_purchase = group_by_hashed_keys(per_bidder, PURCHASE).agg(
        F.min("bid").alias("bid"),
        F.sum("offer_rows").alias("offer_rows"),
        F.count_if(is_valid_supplier_id()).alias("bidders"),
    )
    best_bid_columns = [f"bid.{column}" for column in BID_COLUMNS]
    return per_purchase.select(PURCHASE, *best_bid_columns, "offer_rows", "bidders")


def compute_single_bid_share(offers: DataFrame) -> DataFrame:
    """Compute the share of each buyer's purchases that had exactly one bidder."""
    purchases = (
        _filter_valid_bids(offers)
        .groupBy("id_nit_entidad", PURCHASE)
        .agg((F.count_distinct(BIDDER) == 1).alias("single"))
    )
    return purchases.groupBy("id_nit_entidad").agg(
        F.count("*").alias("purchases"),
        F.count_if("single").alias("single_bid_purchases"),
        (F.count_if("single") / F.count("*")).alias("single_bid_share"),
    )


def estimate_distinct_bidders(offers: DataFrame) -> DataFrame:
    """Estimate distinct bidders per buyer and overall using bounded-size theta sketches."""
    per_buyer = (
        offers.filter(is_valid_supplier_id())
        .groupBy(F.lit("buyer").alias("level"), "id_nit_entidad")
        .agg(
            F.count("*").alias("offer_rows"),
            F.theta_sketch_agg(BIDDER, SKETCH_BITS).alias("sketch"),
        )
    )
    total = per_buyer.agg(
        F.lit("total").alias("level"),
        sum_counts("offer_rows").alias("offer_rows"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )
    sketches = per_buyer.unionByName(total, allowMissingColumns=True)
    return sketches.withColumn(
        "approx_bidders", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def find_co_bidding_pairs(
    offers: DataFrame, processes: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Return supplier pairs that co-bid on at least ``min_shared`` purchases, with wins in those."""
    bids = _filter_valid_bids(offers).select(PURCHASE, BIDDER, F.lit(False))
    wins = processes.filter(is_valid_supplier_id()).select(
        "id_portafolio", BIDDER, F.lit(True)
    )
    memberships = (
        bids.union(wins)
        .toDF("group", "member", "is_win")
        .groupBy("group", "member")
        .agg(
            F.bool_or("is_win").alias("marked"),
            F.bool_and("is_win").alias("without_bid"),
        )
        .filter(~F.col("without_bid"))
        .drop("without_bid")
    )
    pairs = find_co_occurring_pairs(materialize(memberships, "bids"), min_shared)
    return pairs.toDF(
        "supplier_a", "supplier_b", "shared_purchases", "wins_a", "wins_b"
    )


def find_related_bidders(
    offers: DataFrame,
    registry: DataFrame,
    few_representatives: int = REPRESENTATIVE_SKEW_THRESHOLD,
) -> DataFrame:
    """Return purchases in which two or more bidders share a legal representative.

    A placeholder id can be a hot key in both bids and representatives. To limit join fan-out, only
    representatives shared by at least two actual bidders are joined. Each purchase's most skewed
    bidder is excluded from that join: a match needs a second bidder, so it is semi-joined on the
    other bidders' representatives instead. Bidder ids are collected last, for output rows only.
    """
    bids = materialize(
        _filter_valid_bids(offers).select(PURCHASE, BIDDER).distinct(), "bids"
    )
    shared_reps = materialize(
        _find_shared_representatives(bids, registry), "representatives"
    )
    skewed = _find_max_fanout_bidders(bids, shared_reps, few_representatives)
    if skewed is None:
        bid_reps = lookup(bids, shared_reps, BIDDER, how="inner")
    else:
        other_bids = lookup(bids, skewed, PURCHASE).filter(
            ~F.col(BIDDER).eqNullSafe(F.col("widest"))
        )
        other_bids = lookup(other_bids, shared_reps, BIDDER, how="inner")
        candidates = other_bids.select(
            PURCHASE, REPRESENTATIVE, F.col("widest").alias(BIDDER)
        ).distinct()
        skewed_matches = lookup(
            candidates, shared_reps, BIDDER, REPRESENTATIVE, how="left_semi"
        )
        bid_reps = other_bids.drop("widest").unionByName(skewed_matches)
    counts = bid_reps.groupBy(PURCHASE, REPRESENTATIVE).agg(
        F.count("*").alias("bidders")
    )
    related = lookup(
        bid_reps, counts.filter("bidders > 1"), PURCHASE, REPRESENTATIVE, how="inner"
    )
    bidder_ids = F.array_join(F.sort_array(F.collect_list(BIDDER)), ",").alias(
        "bidder_ids"
    )
    return related.groupBy(PURCHASE, REPRESENTATIVE, "bidders").agg(bidder_ids)


def _find_shared_representatives(bids: DataFrame, registry: DataFrame) -> DataFrame:
    """Return (bidder, representative) pairs for representatives of more than one bidder."""
    with_rep = registry.filter(F.col(REPRESENTATIVE) != NOT_DEFINED)
    pairs = with_rep.select(
        explode_distinct_values(*REGISTRY_IDS).alias(BIDDER), REPRESENTATIVE
    ).distinct()
    pairs = lookup(pairs, bids.select(BIDDER).distinct(), BIDDER, how="inner")
    shared_reps = pairs.groupBy(REPRESENTATIVE).count().filter("count > 1")
    return lookup(pairs, shared_reps, REPRESENTATIVE, how="inner").select(
        BIDDER, REPRESENTATIVE
    )


def _find_max_fanout_bidders(
    bids: DataFrame, shared_reps: DataFrame, threshold: int
) -> DataFrame | None:
    skewed_bidders = (
        shared_reps.groupBy(BIDDER).count().filter(F.col("count") > threshold)
    )
    max_fanout_bidders = (
        lookup(bids, materialize(skewed_bidders, "bidders"), BIDDER, how="inner")
        .groupBy(PURCHASE)
        .agg(F.max(F.struct("count", BIDDER))[BIDDER].alias("widest"))
    )
    return materialize_if_any(max_fanout_bidders, "bidders")
