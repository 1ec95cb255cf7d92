"""Run indicator jobs on an archive, staging snapshots and results in a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.indicators import watchlists
from tenderlens.indicators.catalog import INDICATORS
from tenderlens.indicators.job import (
    INDICATORS_WITH_HISTORY,
    evaluate_all,
    get_input_columns,
    run_backfill,
    run_indicator,
)
from tenderlens.indicators.results import read_results
from tenderlens.operators.combine import union_all
from tenderlens.sources.archive import Archive
from tenderlens.sources.loads import open_loads
from tenderlens.sources.scratch import materialize, scratch_folder


def _run(spark: SparkSession, folder: str, name: str) -> DataFrame:
    archive = Archive(spark, folder)
    snapshots = archive.to_snapshots(INDICATORS[name].inputs)
    results_path = scratch_folder(spark, "results")
    return run_indicator(
        spark, name, snapshots.location, results_path, archive.cut_date
    )


def concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases where a buyer awards three or more processes to one supplier in a year."""
    return _run(spark, folder, "concentration")


def costly_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Count awards that exceed the lowest bid, where that bid came from another supplier."""
    return _run(spark, folder, "costly_offers")


def inactive_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count awarded suppliers whose business registration is cancelled."""
    return _run(spark, folder, "inactive_suppliers")


def exposed_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Count processes awarded to politically exposed persons."""
    return _run(spark, folder, "exposed_persons")


def sensitive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Count processes awarded to officials in posts with a corruption risk."""
    return _run(spark, folder, "sensitive_posts")


def cancelled_contractors(spark: SparkSession, folder: str) -> DataFrame:
    """Count awarded suppliers who legally represented the supplier of a cancelled contract."""
    return _run(spark, folder, "cancelled_contractors")


def delivery_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries below the agreed quantity and the affected contracts."""
    return _run(spark, folder, "delivery_shortfalls")


def fined_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count awarded suppliers named in a fine or sanction."""
    return _run(spark, folder, "fined_suppliers")


def unfinished_works(spark: SparkSession, folder: str) -> DataFrame:
    """Count awarded suppliers named in the register of unfinished public works."""
    return _run(spark, folder, "unfinished_works")


def fiscal_liability(spark: SparkSession, folder: str) -> DataFrame:
    """Count awarded suppliers who have been held fiscally liable."""
    return _run(spark, folder, "fiscal_liability")


def all_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all ten indicators directly from the archive, for ad hoc use without a weekly run."""
    archive = Archive(spark, folder)
    columns = get_input_columns()
    input_dfs = archive.loads(columns)
    input_dfs[PROCESSES] = materialize(
        input_dfs[PROCESSES].select(columns[PROCESSES]), "processes"
    )
    return evaluate_all(input_dfs, archive.cut_date)


def persons_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exposed-person and sensitive-post indicators with deduplicated watchlists."""
    archive = Archive(spark, folder)
    names = ("exposed_persons", "sensitive_posts")
    indicators = [INDICATORS[name].with_distinct_list() for name in names]
    return union_all(
        indicator.evaluate(archive.loads(indicator.inputs), archive.cut_date)
        for indicator in indicators
    )


def backfill_results(archive: Archive) -> str:
    """Run the backfill on an archive and return the results path."""
    snapshots = archive.to_snapshots(
        get_input_columns(INDICATORS_WITH_HISTORY), all_loads=True
    )
    results_path = scratch_folder(archive.spark, "results")
    run_backfill(archive.spark, snapshots.location, results_path)
    return results_path


def indicator_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inactive-supplier and exposed-person indicators for every watchlist snapshot."""
    return read_results(spark, backfill_results(Archive(spark, folder)))


def supplier_watchlist(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Union the seven watchlists into one table of distinct IDs and names."""
    datasets = [watchlist.dataset for watchlist in watchlists.WATCHLISTS]
    return watchlists.union_watchlists(open_loads(spark, folder, day).loads(datasets))
