"""Command-line interface with one subcommand per job. Run ``python -m tenderlens --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import DATASETS, PROCESSES, REGISTRY
from tenderlens.cleaning.job import run_cleaning
from tenderlens.cleaning.losses import audit_export
from tenderlens.indicators.catalog import INDICATORS
from tenderlens.indicators.job import run_backfill, run_indicator
from tenderlens.indicators.queries import supplier_watchlist
from tenderlens.models import queries as model_queries
from tenderlens.plans.registry import diff_loads, run_registry_merge
from tenderlens.plans.weekly import Zones, run_weekly
from tenderlens.reports import queries as report_queries
from tenderlens.reports.consistency import reconcile_contracts
from tenderlens.serving.publishing import publish_results
from tenderlens.serving.schemas import INDICATOR_TABLE
from tenderlens.session import build_session
from tenderlens.sources.landing import ExportFormat
from tenderlens.sources.scratch import temporary_scratch
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming import (
    alerts,
    dedupe,
    messages,
    refresh,
    reloading,
    running,
    totals,
)
from tenderlens.streaming.chain import StreamZones, run_alert_pipeline
from tenderlens.streaming.checks import CHECKS
from tenderlens.streaming.contracts import STORED_SCHEMA
from tenderlens.streaming.plain_lines import start_plain_ingest
from tenderlens.streaming.runtime import Pace, StreamJob


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        n: f
        for n, f in members
        if f.__module__ == module.__name__ and not n.startswith("_")
    }


REPORTS = {
    "supplier_watchlist": supplier_watchlist,
    **_get_public_functions(report_queries),
    **_get_public_functions(model_queries),
}


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _sources(text: str) -> Sources:
    return _pairs(text) if text.partition("=")[0] in DATASETS else text


def _formats(text: str) -> dict[str, ExportFormat]:
    return {name: ExportFormat(value) for name, value in _pairs(text).items()}


class _Mapping(argparse.Action):
    """Collect repeated ``key=value`` options into a dict. Values may contain commas."""

    def __call__(self, parser, namespace, values, option_string=None):
        key, _, value = values.partition("=")
        setattr(namespace, self.dest, {**getattr(namespace, self.dest, {}), key: value})


# Options are named after the jobs' parameters. Those not listed here are required paths.
OPTIONS = {
    "dataset": {"required": True, "choices": DATASETS},
    "name": {"required": True, "choices": INDICATORS},
    "report": {"required": True, "choices": REPORTS},
    "cut_date": {"required": True, "type": date.fromisoformat},
    "run_date": {"required": True, "type": date.fromisoformat},
    "since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the earlier cut date",
    },
    "sources": {
        "required": True,
        "type": _sources,
        "help": "snapshot zone, or dataset=path,...",
    },
    "day": {"type": date.fromisoformat},
    "export_format": {"type": ExportFormat, "choices": list(ExportFormat)},
    "formats": {
        "type": _formats,
        "help": "dataset=format,... for exports that are not CSV",
    },
    "field_names": {
        "action": _Mapping,
        "metavar": "COLUMN=FIELD",
        "help": "may be repeated",
    },
    "keep_other_fields": {
        "action": "store_false",
        "help": "drop the fields that no job uses",
    },
    "wait_seconds": {"type": float, "help": "how long to wait for success markers"},
    "distinct_list": {"action": "store_true"},
    "resume": {"action": "store_true", "help": "skip the steps that had finished"},
    "table_schema": {
        "action": "store_const",
        "const": INDICATOR_TABLE.with_long_counts(),
        "help": "publish counts as 64-bit integers",
    },
    "names": {
        "nargs": "+",
        "choices": CHECKS,
        "help": "the checks to run; all by default",
    },
    "days_back": {"type": int, "help": "how many days before today to refresh as well"},
    "plain": {
        "action": "store_true",
        "help": "lines are contracts without an envelope",
    },
    "lateness": {"help": "an interval such as '5 minutes'"},
    "pause_seconds": {"type": float},
    "cycles": {"type": lambda count: range(int(count)), "help": "stop after this many"},
}
FLAGS = {
    "field_names": "--field",
    "keep_other_fields": "--declared-only",
    "table_schema": "--long-counts",
}


def _weekly(
    spark: SparkSession,
    landing: str,
    snapshots: str,
    results: str,
    serving: str,
    **options,
) -> DataFrame:
    """Clean the ten exports, compute the ten indicators and publish them."""
    return run_weekly(spark, Zones(landing, snapshots, results, serving), **options)


def _compare_registry(
    spark: SparkSession, sources: Sources, since: date, cut_date: date, destination: str
) -> None:
    """Write the diff between two company registry snapshots to a new Parquet directory."""
    old_df, new_df = (
        Snapshots(spark, sources).required(REGISTRY, day) for day in (since, cut_date)
    )
    diff_loads(old_df, new_df).write.parquet(destination)


def _report(
    spark: SparkSession,
    report: str,
    source: str,
    destination: str,
    day: date | None = None,
) -> None:
    """Write a report or model scores to a new Parquet directory."""
    REPORTS[report](spark, source, day).write.parquet(destination)


def _check_links(
    spark: SparkSession, source: str, orphans: str, day: date | None = None
) -> DataFrame:
    """Count orphan rows with no matching process and write them to a new directory."""
    return report_queries.export_link_report(spark, source, day, orphans)


def _reconcile(
    spark: SparkSession, contracts: str, sources: Sources, destination: str
) -> None:
    """Reconcile streamed contracts with the latest processes; write to a new Parquet directory."""
    events_df = spark.read.schema(STORED_SCHEMA).parquet(contracts)
    processes_df = Snapshots(spark, sources).latest(PROCESSES)
    reconcile_contracts(events_df, processes_df).write.parquet(destination)


def _deliver(
    spark: SparkSession, source: str, pace: Pace, **locations: str
) -> StreamJob:
    """Stream raw messages from Parquet to compressed JSON, partitioned by event date."""
    stream_df = messages.read_messages(spark, source, pace)
    return messages.start_delivery(stream_df, pace=pace, **locations)


def _chain(
    spark: SparkSession, source: str, sources: Sources, destination: str, pace: Pace
) -> StreamJob:
    """Deliver, ingest and screen raw messages, writing all output under one destination."""
    stream_df = messages.read_messages(spark, source, pace)
    return run_alert_pipeline(stream_df, sources, StreamZones.under(destination), pace)


COMMANDS = {
    "clean": (
        run_cleaning,
        "source destination dataset cut_date export_format field_names keep_other_fields"
        " wait_seconds",
    ),
    "audit": (audit_export, "source dataset cut_date export_format"),
    "indicator": (run_indicator, "name sources destination run_date distinct_list"),
    "backfill": (run_backfill, "sources destination"),
    "publish": (publish_results, "results serving run_date table_schema"),
    "weekly": (
        _weekly,
        "landing snapshots results serving run_date formats resume wait_seconds table_schema",
    ),
    "compare-registry": (_compare_registry, "sources since cut_date destination"),
    "merge-registry": (run_registry_merge, "sources destination"),
    "report": (_report, "report source destination day"),
    "check-links": (_check_links, "source orphans day"),
    "reconcile": (_reconcile, "contracts sources destination"),
    "deliver": (_deliver, "source delivered errors checkpoint pace"),
    "ingest": (messages.start_ingest, "landed contracts errors checkpoint pace"),
    "ingest-plain": (start_plain_ingest, "landed contracts errors checkpoint pace"),
    "alerts": (
        alerts.start_alerts,
        "contracts sources results serving checkpoint names lateness pace",
    ),
    "chain": (_chain, "source sources destination pace"),
    "dedupe": (dedupe.start_deduplication, "contracts output checkpoint pace"),
    "buyer-totals": (
        totals.start_buyer_totals,
        "contracts sources output checkpoint lateness pace",
    ),
    "final-totals": (
        totals.start_final_totals,
        "contracts output checkpoint lateness pace",
    ),
    "screen-on-arrival": (
        reloading.start_list_screening,
        "contracts sources output checkpoint pace",
    ),
    "running-concentration": (
        running.start_running_concentration,
        "contracts sources output checkpoint pace",
    ),
    "refresh-contracts": (
        refresh.run_contract_refresh,
        "landed contracts day plain days_back pause_seconds cycles",
    ),
    "refresh-alerts": (
        refresh.run_alert_refresh,
        "contracts sources results serving day days_back pause_seconds cycles",
    ),
}
# Commands that also print their small result DataFrame.
COMMANDS_WITH_OUTPUT = ("audit", "check-links", "indicator", "publish", "weekly")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tenderlens", description="Procurement risk analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, parameters) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for parameter in parameters.split():
            if parameter == "pace":
                _add_trigger_arguments(subparser)
            else:
                flag = FLAGS.get(parameter, "--" + parameter.replace("_", "-"))
                settings = OPTIONS.get(parameter, {"required": True, "metavar": "PATH"})
                subparser.add_argument(flag, dest=parameter, **settings)
    return parser


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    seconds = messages.DELIVERY_TRIGGER.seconds
    parser.add_argument(
        "--every", type=float, default=seconds, help="seconds between batches"
    )
    parser.add_argument(
        "--catch-up",
        dest="every",
        action="store_const",
        const=None,
        help="work off what has landed, then stop",
    )
    parser.add_argument(
        "--max-files", type=int, default=None, help="the most files in a batch"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in a new one that is stopped on exit."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("max_files"))
    job, _ = COMMANDS[command]
    session = nullcontext(spark) if spark else build_session(f"tenderlens {command}")
    with session as spark, temporary_scratch(spark):
        result = job(spark, **options)
        if isinstance(result, StreamJob):
            result.wait()
        elif command in COMMANDS_WITH_OUTPUT:
            result.show(truncate=False)
