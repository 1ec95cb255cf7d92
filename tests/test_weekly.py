import pytest

from tenderlens import cli
from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.cleaning.sql import TYPED_PROCESSES
from tenderlens.indicators import job
from tenderlens.indicators.results import read_results, write_results
from tenderlens.indicators.sql import ALL_INDICATORS
from tenderlens.plans import weekly
from tenderlens.reports.sql import PROCESS_FLAGS
from tenderlens.serving import dashboard
from tenderlens.serving.publishing import open_indicator_table
from tenderlens.serving.sql import cast_to_serving_schema
from tenderlens.sources.landing import IncompleteExport, LandedExport
from tenderlens.sources.snapshots import Snapshots
from tests.downloads import populate_landing_zone, write_csv_export
from tests.support import CUTOFF_DATE, assert_matches_sql


@pytest.fixture
def zones(tmp_path):
    names = ("landing", "snapshots", "results", "serving")
    return weekly.Zones(*(f"{tmp_path}/{name}" for name in names))


def test_run_fails_fast_when_exports_are_missing(spark, zones, tmp_path):
    write_csv_export(LandedExport(zones.landing, PROCESSES, CUTOFF_DATE), [])
    with pytest.raises(IncompleteExport):
        weekly.run_weekly(spark, zones, CUTOFF_DATE)
    assert not (tmp_path / "snapshots").exists()


def test_failed_run_publishes_nothing_and_can_be_resumed(
    spark, archive, zones, monkeypatch
):
    populate_landing_zone(archive, zones.landing)
    serving_table = open_indicator_table(spark, zones.serving)
    started_indicators = []
    run_indicator = weekly.run_indicator

    def flaky_run_indicator(spark, name, *args, **kwargs):
        started_indicators.append(name)
        if name == "fined_suppliers" and started_indicators.count(name) == 1:
            raise RuntimeError("lost")
        return run_indicator(spark, name, *args, **kwargs)

    monkeypatch.setattr(weekly, "run_indicator", flaky_run_indicator)
    with pytest.raises(RuntimeError, match="lost"):
        weekly.run_weekly(spark, zones, CUTOFF_DATE)
    assert read_results(spark, zones.results).count() == 9
    assert serving_table.read().isEmpty()

    serving_df = weekly.run_weekly(spark, zones, CUTOFF_DATE, resume=True)
    assert started_indicators[10:] == ["fined_suppliers"]
    assert_matches_sql(serving_df, archive, cast_to_serving_schema(ALL_INDICATORS))
    dashboard.summarize_indicator_groups(serving_df)
    assert spark.table(dashboard.INDICATOR_VIEW).count() == 10


@pytest.mark.parametrize("tables", ["archive", "empty_archive"])
def test_indicators_reuse_shared_process_count(
    spark, zones, monkeypatch, tables, request
):
    """The shared count includes duplicate rows and rows with no ID, and may be zero."""
    archive_dir = request.getfixturevalue(tables)
    subquery_counts = {}
    populate_landing_zone(archive_dir, zones.landing)

    def count_subqueries_and_write(df, destination, name):
        subquery_counts[name] = (
            df._jdf.queryExecution().optimizedPlan().subqueriesAll().size()
        )
        write_results(df, destination, name)

    monkeypatch.setattr(job, "write_results", count_subqueries_and_write)
    serving_df = weekly.run_weekly(spark, zones, CUTOFF_DATE)
    assert_matches_sql(serving_df, archive_dir, cast_to_serving_schema(ALL_INDICATORS))
    assert list(subquery_counts.values()) == [0] * 10


def test_cli_weekly_run_is_idempotent_and_report_matches_sql(
    spark, archive, zones, tmp_path
):
    populate_landing_zone(archive, zones.landing)
    zone_args = [f"--{name}={path}" for name, path in vars(zones).items()]
    report_args = [f"--source={zones.snapshots}", f"--destination={tmp_path}/flags"]
    for _ in range(2):
        cli.main(["weekly", *zone_args, f"--run-date={CUTOFF_DATE}"], spark)
    cli.main(["report", "--report=process_risk_flags", *report_args], spark)
    serving_df = open_indicator_table(spark, zones.serving).read()
    assert_matches_sql(serving_df, archive, cast_to_serving_schema(ALL_INDICATORS))
    processes_df = Snapshots(spark, zones.snapshots).all_loads(PROCESSES)
    assert_matches_sql(processes_df, archive, TYPED_PROCESSES)
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/flags"), archive, PROCESS_FLAGS)
