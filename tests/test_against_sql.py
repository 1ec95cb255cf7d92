"""Validate every job that produces an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderlens.cleaning import datasets, losses
from tenderlens.cleaning import sql as cleaning_sql
from tenderlens.indicators import queries as indicators
from tenderlens.indicators import sql as indicators_sql
from tenderlens.plans import queries as plans
from tenderlens.plans import sql as plans_sql
from tenderlens.reports import queries as reports
from tenderlens.reports import sql as reports_sql
from tenderlens.reports.competition import find_related_bidders
from tenderlens.serving import queries as serving
from tenderlens.serving import sql as serving_sql
from tenderlens.sources.archive import Archive
from tenderlens.streaming import queries as streaming
from tenderlens.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

TYPED_DATASET_QUERIES = [
    (datasets.PROCESSES, cleaning_sql.TYPED_PROCESSES),
    (datasets.OFFERS, cleaning_sql.TYPED_OFFERS),
    (datasets.REGISTRY, cleaning_sql.TYPED_REGISTRY),
    (datasets.EXPOSED_PERSONS, cleaning_sql.TYPED_EXPOSED_PERSONS),
    (datasets.SENSITIVE_POSTS, cleaning_sql.TYPED_SENSITIVE_POSTS),
    (datasets.UNFINISHED_WORKS, cleaning_sql.TYPED_UNFINISHED_WORKS),
    (datasets.FISCAL_LIABILITIES, cleaning_sql.TYPED_FISCAL_LIABILITIES),
    (datasets.CANCELLED_CONTRACTS, cleaning_sql.TYPED_CANCELLED_CONTRACTS),
    (datasets.DELIVERIES, cleaning_sql.TYPED_DELIVERIES),
    (datasets.SANCTIONS, cleaning_sql.TYPED_SANCTIONS),
]

REFERENCE_QUERIES = {
    losses.cleaning_loss_report: cleaning_sql.PARSE_FAILURES,
    indicators.concentration: indicators_sql.CONCENTRATION,
    indicators.costly_offers: indicators_sql.COSTLY_OFFERS,
    indicators.inactive_suppliers: indicators_sql.INACTIVE_SUPPLIERS,
    indicators.exposed_persons: indicators_sql.EXPOSED_PERSONS,
    indicators.sensitive_posts: indicators_sql.SENSITIVE_POSTS,
    indicators.cancelled_contractors: indicators_sql.CANCELLED_CONTRACTORS,
    indicators.delivery_shortfalls: indicators_sql.DELIVERY_SHORTFALLS,
    indicators.fined_suppliers: indicators_sql.FINED_SUPPLIERS,
    indicators.unfinished_works: indicators_sql.UNFINISHED_WORKS,
    indicators.fiscal_liability: indicators_sql.FISCAL_LIABILITY,
    indicators.all_indicators: indicators_sql.ALL_INDICATORS,
    indicators.persons_counted_once: indicators_sql.PERSONS_COUNTED_ONCE,
    indicators.indicator_backfill: indicators_sql.INDICATOR_HISTORY,
    indicators.supplier_watchlist: indicators_sql.WATCHLIST,
    plans.snapshot_as_of: plans_sql.REGISTRY_AS_OF,
    plans.snapshot_latest: plans_sql.LATEST_PARTIES,
    plans.registry_changes: plans_sql.REGISTRY_CHANGES,
    plans.registry_upsert: plans_sql.MERGED_REGISTRY,
    serving.publish_batch_results: serving_sql.PUBLISHED_RESULTS,
    serving.dashboard_batch_groups: serving_sql.INDICATOR_GROUPS,
    serving.dashboard_stream_alerts: serving_sql.DAILY_ALERTS,
    serving.dashboard_live_alerts: serving_sql.ALERTS_AFTER_EACH_DAY,
    streaming.delivered_messages: streaming_sql.DELIVERED_MESSAGES,
    streaming.dead_letters: streaming_sql.DEAD_LETTERS,
    streaming.ingested_contracts: streaming_sql.INGESTED_CONTRACTS,
    streaming.ingested_across_restarts: streaming_sql.INGESTED_ACROSS_RESTARTS,
    streaming.refreshed_contracts: streaming_sql.CONTRACTS_OF_ONE_DAY,
    streaming.deduplicated_contracts: streaming_sql.FIRST_EVENTS,
    streaming.buyer_window_totals: streaming_sql.BUYER_WINDOW_TOTALS,
    streaming.final_window_totals: streaming_sql.FINAL_WINDOW_TOTALS,
    streaming.screened_on_arrival: streaming_sql.SCREENED_ON_ARRIVAL,
    streaming.running_concentration: streaming_sql.RUNNING_CONCENTRATION,
    streaming.concentration_alerts: streaming_sql.CONCENTRATION_ALERTS,
    streaming.inactive_supplier_alerts: streaming_sql.INACTIVE_SUPPLIER_ALERTS,
    streaming.exposed_person_alerts: streaming_sql.EXPOSED_PERSON_ALERTS,
    streaming.sensitive_post_alerts: streaming_sql.SENSITIVE_POST_ALERTS,
    streaming.cancelled_contractor_alerts: streaming_sql.CANCELLED_CONTRACTOR_ALERTS,
    streaming.fined_supplier_alerts: streaming_sql.FINED_SUPPLIER_ALERTS,
    streaming.unfinished_work_alerts: streaming_sql.UNFINISHED_WORK_ALERTS,
    streaming.fiscal_liability_alerts: streaming_sql.FISCAL_LIABILITY_ALERTS,
    streaming.all_alerts: streaming_sql.ALL_ALERTS,
    streaming.refreshed_alerts: streaming_sql.SINGLE_DAY_ALERTS,
    streaming.alerts_from_messages: streaming_sql.ALERTS_FROM_MESSAGES,
    streaming.reconciled_contracts: streaming_sql.RECONCILED_CONTRACTS,
    reports.export_link_report: reports_sql.EXPORT_LINKS,
    reports.dedupe_processes: reports_sql.DEDUPLICATED_PROCESSES,
    reports.concentration_ranking: reports_sql.CONCENTRATION_RANKING,
    reports.split_purchases: reports_sql.SPLIT_PURCHASES,
    reports.cancellations_per_representative: reports_sql.CANCELLATIONS_PER_REPRESENTATIVE,
    reports.offer_ranking: reports_sql.OFFER_RANKING,
    reports.lowest_offer_per_portfolio: reports_sql.LOWEST_OFFERS,
    reports.single_bid_share: reports_sql.SINGLE_BID_SHARE,
    reports.co_bidding_pairs: reports_sql.CO_BIDDING_PAIRS,
    reports.related_bidders: reports_sql.RELATED_BIDDERS,
    reports.costly_offer_cases: reports_sql.COSTLY_OFFER_CASES,
    reports.inactive_supplier_cases: reports_sql.INACTIVE_SUPPLIER_CASES,
    reports.delivery_shortfall_cases: reports_sql.DELIVERY_SHORTFALL_CASES,
    reports.supplier_delivery_delays: reports_sql.DELIVERY_DELAYS,
    reports.unregistered_suppliers: reports_sql.UNREGISTERED_SUPPLIERS,
    reports.awards_during_office: reports_sql.AWARDS_DURING_OFFICE,
    reports.process_risk_flags: reports_sql.PROCESS_FLAGS,
    reports.supplier_risk_profile: reports_sql.SUPPLIER_PROFILES,
    reports.buyer_risk_rollup: reports_sql.BUYER_ROLLUP,
    reports.near_name_matches: reports_sql.NEAR_NAMES,
    reports.company_groups: reports_sql.COMPANY_GROUPS,
    reports.group_concentration: reports_sql.GROUP_CONCENTRATION,
    reports.hops_to_cancelled_contractor: reports_sql.HOPS_TO_CANCELLED,
}

# Jobs that iterate, branch on the data or must return a row even for empty input.
EMPTY_INPUT_CASES = [
    losses.cleaning_loss_report,
    indicators.all_indicators,
    indicators.fined_suppliers,
    plans.snapshot_latest,
    plans.registry_upsert,
    serving.publish_batch_results,
    serving.dashboard_live_alerts,
    streaming.delivered_messages,
    streaming.ingested_across_restarts,
    streaming.final_window_totals,
    streaming.screened_on_arrival,
    streaming.running_concentration,
    streaming.all_alerts,
    streaming.refreshed_alerts,
    reports.export_link_report,
    reports.concentration_ranking,
    reports.co_bidding_pairs,
    reports.buyer_risk_rollup,
    reports.company_groups,
    reports.hops_to_cancelled_contractor,
]


@pytest.mark.parametrize(
    ("dataset", "sql"),
    TYPED_DATASET_QUERIES,
    ids=[dataset.name for dataset, _ in TYPED_DATASET_QUERIES],
)
def test_cleaned_rows_match_reference_sql(spark, archive, dataset, sql):
    assert_matches_sql(Archive(spark, archive).all_loads(dataset), archive, sql)


@pytest.fixture(scope="module")
def results(spark, archive, empty_archive, request):
    """Run the selected tests' jobs concurrently in separate Spark sessions, as they mostly wait."""
    archive_by_test = {
        "test_result": archive,
        "test_result_without_input": empty_archive,
    }
    runs = [
        (test.callspec.params["query"], archive_by_test[test.originalname])
        for test in request.session.items
        if test.module is request.module and test.originalname in archive_by_test
    ]
    with ThreadPoolExecutor(4) as pool:
        return {run: pool.submit(run[0], spark.newSession(), run[1]) for run in runs}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result(results, archive, query):
    row_count = assert_matches_sql(
        results[query, archive].result(), archive, REFERENCE_QUERIES[query]
    )
    assert row_count > 0


def test_related_bidders_match_reference_sql_with_zero_representative_threshold(
    spark, archive
):
    loads = Archive(spark, archive).loads([datasets.OFFERS, datasets.REGISTRY])
    related_df = find_related_bidders(*loads.values(), few_representatives=0)
    assert_matches_sql(related_df, archive, reports_sql.RELATED_BIDDERS)


@pytest.mark.parametrize("query", EMPTY_INPUT_CASES, ids=lambda query: query.__name__)
def test_result_without_input(results, empty_archive, query):
    assert_matches_sql(
        results[query, empty_archive].result(), empty_archive, REFERENCE_QUERIES[query]
    )
