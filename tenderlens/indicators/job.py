"""Jobs that read snapshots, compute indicators and write the results."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.cleaning.layout import Dataset
from tenderlens.indicators.awards import RECENCY_ORDER
from tenderlens.indicators.catalog import INDICATORS
from tenderlens.indicators.results import read_results, write_results
from tenderlens.operators.combine import union_all
from tenderlens.operators.dedupe import keep_max_by
from tenderlens.session import run_each
from tenderlens.sources.scratch import materialize
from tenderlens.sources.snapshots import Snapshots, Sources

# Indicators whose watchlists get a full load every week and therefore have a snapshot history.
INDICATORS_WITH_HISTORY = ("inactive_suppliers", "exposed_persons")
DEDUPE_KEYS = ("id_proceso", "id_portafolio")


def run_indicator(
    spark: SparkSession,
    name: str,
    sources: Sources,
    destination: str,
    run_date: date,
    *,
    distinct_list: bool = False,
    current: DataFrame | None = None,
    process_count: int | None = None,
) -> DataFrame:
    """Compute one indicator from the ``run_date`` snapshots, then write and return its result.

    ``sources`` is the snapshot zone or a mapping of dataset names to paths. ``distinct_list``
    deduplicates the watchlist, so a person counts once per process. ``current`` is the output of
    ``shared_current_rows``, and ``process_count`` is the row count of the process snapshot.
    """
    indicator = (
        INDICATORS[name].with_distinct_list() if distinct_list else INDICATORS[name]
    )
    snapshots = Snapshots(spark, sources)
    input_dfs = {
        dataset: snapshots.required(dataset, run_date) for dataset in indicator.inputs
    }
    write_results(
        indicator.evaluate(input_dfs, run_date, current, process_count),
        destination,
        name,
    )
    return read_results(spark, destination, run_date, name)


def run_backfill(
    spark: SparkSession,
    sources: Sources,
    destination: str,
    names: Iterable[str] = INDICATORS_WITH_HISTORY,
) -> DataFrame:
    """Screen the latest process snapshot against every snapshot of each indicator's watchlist."""
    snapshots = Snapshots(spark, sources)

    def backfill_indicator(name: str) -> None:
        indicator = INDICATORS[name]
        watchlist_dataset = indicator.measure.watchlist.dataset
        input_dfs = {
            PROCESSES: snapshots.latest(PROCESSES),
            watchlist_dataset: snapshots.all_loads(watchlist_dataset),
        }
        history = indicator.evaluate_history(
            input_dfs, snapshots.cut_dates(watchlist_dataset)
        )
        write_results(history, destination, name)

    run_each(spark, backfill_indicator, names)
    return read_results(spark, destination)


def shared_current_rows(processes: DataFrame, key: str) -> DataFrame:
    """Deduplicate processes by ``key`` and materialize them for all indicators using that key."""
    indicator_names = [
        name for name, indicator in INDICATORS.items() if indicator.one_row_per == key
    ]
    order_columns = [
        column
        for column in RECENCY_ORDER
        if column in get_input_columns(indicator_names)[PROCESSES]
    ]
    return materialize(keep_max_by(processes, [key], order_columns), "current-rows")


def evaluate_all(input_dfs: Mapping[Dataset, DataFrame], run_date: date) -> DataFrame:
    """Compute all ten indicators from cleaned inputs without writing the results."""
    processes = input_dfs[PROCESSES]
    deduplicated_dfs = run_each(
        processes.sparkSession, partial(shared_current_rows, processes), DEDUPE_KEYS
    )
    latest_by_key = dict(zip(DEDUPE_KEYS, deduplicated_dfs))
    return union_all(
        indicator.evaluate(
            input_dfs, run_date, latest_by_key.get(indicator.one_row_per)
        )
        for indicator in INDICATORS.values()
    )


def get_input_columns(
    names: Iterable[str] = tuple(INDICATORS),
) -> dict[Dataset, list[str]]:
    """Return the columns required by the given indicators, keyed by dataset."""
    columns: dict[Dataset, list[str]] = {}
    for name in names:
        for dataset, required_columns in INDICATORS[name].inputs.items():
            columns[dataset] = list(
                dict.fromkeys([*columns.get(dataset, ()), *required_columns])
            )
    return columns


def get_input_datasets() -> list[Dataset]:
    return list(get_input_columns())
