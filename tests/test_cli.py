import inspect
from datetime import date

import pytest

from tenderlens import cli
from tenderlens.cleaning.datasets import REGISTRY
from tenderlens.sources.landing import LandedExport
from tenderlens.streaming.contracts import CONTRACT_COLUMNS
from tenderlens.streaming.sql import CONTRACTS_OF_ONE_DAY
from tests.downloads import write_csv_export
from tests.support import CUTOFF_DATE, assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_options_match_job_signature(command):
    job, parameters = cli.COMMANDS[command]
    inspect.signature(job).bind("spark", **dict.fromkeys(parameters.split()))


def test_sources_option_accepts_zone_or_named_paths():
    common_args = [
        "indicator",
        "--name=concentration",
        "--destination=out",
        "--run-date=2024-03-31",
    ]
    parse_args = cli.build_parser().parse_args
    assert (
        parse_args([*common_args, "--sources=/data/env=live"]).sources
        == "/data/env=live"
    )
    options = parse_args(
        [*common_args, "--sources=tender_processes=/a,tender_offers=/b"]
    )
    assert options.sources == {"tender_processes": "/a", "tender_offers": "/b"}
    assert options.run_date == date(2024, 3, 31)


def test_field_names_can_contain_commas():
    command_line = (
        "clean --source=a --destination=b --dataset=store_orders --cut-date=2024-03-31"
    )
    field_args = ["--field=monto_x=Valor, neto", "--field=id_y=Y"]
    options = cli.build_parser().parse_args([*command_line.split(), *field_args])
    assert options.field_names == {"monto_x": "Valor, neto", "id_y": "Y"}


@pytest.fixture
def run(spark):
    def run_command(command, *flags, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags, *option_args], spark)

    return run_command


def test_cleans_audits_and_compares_registry(spark, run, tmp_path, capsys):
    registration = {
        "id_camara": "07",
        "id_matricula_mercantil": "1",
        "fecha_matricula": "17000101",
    }
    for cut_date, status in ((date(2024, 3, 24), "ACTIVA"), (CUTOFF_DATE, "CANCELADA")):
        export = LandedExport(f"{tmp_path}/landing", REGISTRY, cut_date)
        write_csv_export(export, [registration | {"tipo_estado_matricula": status}])
        load_options = {
            "source": export.zone,
            "dataset": REGISTRY.name,
            "cut_date": cut_date,
        }
        run("clean", "--declared-only", destination=tmp_path / "typed", **load_options)
    run("audit", **load_options)
    assert "|fecha_matricula|1|0|0|1|" in capsys.readouterr().out.replace(" ", "")

    date_options = {"since": "2024-03-24", "cut_date": CUTOFF_DATE}
    run(
        "compare-registry",
        sources=tmp_path / "typed",
        destination=tmp_path / "changes",
        **date_options,
    )
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    assert collect_sorted_rows(changes_df, "change_kind", "new_status") == [
        ("changed", "CANCELADA")
    ]


def test_delivers_messages_and_refreshes_daily_contracts(spark, run, archive, tmp_path):
    landing_dir = tmp_path / "landed"
    contracts_dir = tmp_path / "contracts"
    path_options = {
        "delivered": landing_dir,
        "errors": tmp_path / "errors",
        "checkpoint": tmp_path / "saved",
    }
    run(
        "deliver",
        "--catch-up",
        source=f"{archive}/contract_messages.parquet",
        **path_options,
    )
    run(
        "refresh-contracts",
        landed=landing_dir,
        contracts=contracts_dir,
        day="2024-04-03",
        cycles=1,
    )
    stored_df = spark.read.parquet(str(contracts_dir)).select(*CONTRACT_COLUMNS)
    assert_matches_sql(stored_df, archive, CONTRACTS_OF_ONE_DAY)
