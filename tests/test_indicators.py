"""Tests for indicator counting rules on small, hand-checkable inputs, and for result storage."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from tenderlens.cleaning.datasets import (
    DELIVERIES,
    OFFERS,
    PROCESSES,
    REGISTRY,
    SENSITIVE_POSTS,
)
from tenderlens.indicators.catalog import INDICATORS
from tenderlens.indicators.job import run_indicator
from tenderlens.indicators.results import read_results
from tenderlens.serving.publishing import (
    SchemaViolation,
    open_indicator_table,
    validate_and_load,
    publish_results,
)
from tenderlens.serving.schemas import ALERT_TABLE, INDICATOR_TABLE
from tenderlens.sources.snapshots import MissingSnapshot, Snapshots
from tenderlens.sources.versioned import VersionedTable
from tests.support import (
    CUTOFF_DATE,
    create_cleaned_df,
    get_final_plan,
    create_df,
    settings,
    collect_sorted_rows,
)


def make_process_row(serial, supplier, price="10", **fields):
    return {
        "id_proceso": f"CO1.REQ.{serial}",
        "id_portafolio": f"P{serial}",
        "id_nit_proveedor": supplier,
        "monto_precio_base": price,
        **fields,
    }


def tallies(spark, indicator, rows_by_dataset):
    """Evaluate an indicator and return its irregularity count, flagged contract count, amount and total count."""
    input_dfs = {
        dataset: create_cleaned_df(spark, dataset, rows)
        for dataset, rows in rows_by_dataset.items()
    }
    return collect_sorted_rows(indicator.evaluate(input_dfs, CUTOFF_DATE))[0][2:6]


def test_concentration_requires_at_least_three_awards(spark):
    suppliers = ["two"] * 2 + ["three"] * 3 + ["four"] * 4 + ["No Definido", None] * 3
    rows = [
        make_process_row(serial, supplier) for serial, supplier in enumerate(suppliers)
    ]
    assert tallies(spark, INDICATORS["concentration"], {PROCESSES: rows + rows}) == (
        2,
        7,
        70,
        3,
    )


def test_costly_offers_requires_lower_bid_from_another_supplier(spark):
    award_fields = {"monto_total_adjudicado": "100", "nombre_proveedor": "Winner"}
    bids = [
        ("P1", "rival", "Rival", "90"),
        ("P1", "unpriced", "Unpriced", None),
        ("P2", "other id", " WINNER", "90"),
        ("P3", "winner", "Other name", "90"),
        ("P4", "rival", "Rival", "100"),
    ]
    columns = (
        "id_proceso_compra",
        "id_nit_proveedor",
        "nombre_proveedor",
        "monto_oferta",
    )
    rows_by_dataset = {
        PROCESSES: [
            make_process_row(serial, "winner", **award_fields) for serial in range(1, 5)
        ],
        OFFERS: [dict(zip(columns, bid)) for bid in bids],
    }
    assert tallies(spark, INDICATORS["costly_offers"], rows_by_dataset) == (1, 1, 10, 5)


def test_cancelled_registration_matches_once_on_either_id(spark):
    registrations = [
        ("a", None, "CANCELADA"),
        (None, "b", "CANCELADA"),
        ("c", "c", "CANCELADA"),
    ]
    registrations.append(("d", "d", "Cancelada"))
    columns = ("id_nit_empresa", "id_empresa", "tipo_estado_matricula")
    rows_by_dataset = {
        PROCESSES: [
            make_process_row(n, supplier) for n, supplier in enumerate([*"abccd", None])
        ],
        REGISTRY: [dict(zip(columns, registration)) for registration in registrations],
    }
    assert tallies(spark, INDICATORS["inactive_suppliers"], rows_by_dataset) == (
        3,
        3,
        30,
        6,
    )


def test_duplicate_join_keys_fan_out_unless_lookup_is_deduplicated(spark):
    rows_by_dataset = {
        PROCESSES: [make_process_row(1, "a")] * 2,
        SENSITIVE_POSTS: [{"id_nit_identificacion": "a"}] * 3,
    }
    assert tallies(spark, INDICATORS["sensitive_posts"], rows_by_dataset) == (
        6,
        6,
        60,
        2,
    )
    assert tallies(
        spark, INDICATORS["sensitive_posts"].with_distinct_list(), rows_by_dataset
    ) == (2, 2, 20, 2)


def test_delivery_shortfalls_sums_distinct_prices(spark):
    prices = {1: "1.5", 2: "1.50", 3: "2", 4: "100"}
    received_quantities = [
        (1, "9"),
        (1, "9"),
        (2, "0"),
        (3, "9.5"),
        (4, "10.00"),
        (4, "No Definido"),
    ]
    rows_by_dataset = {
        PROCESSES: [
            make_process_row(serial, "a", price) for serial, price in prices.items()
        ],
        DELIVERIES: [
            {
                "id_contrato": f"CO1.PCCNTR.{serial}",
                "cant_recibir": "10",
                "cant_recibida": quantity,
            }
            for serial, quantity in received_quantities
        ],
    }
    assert tallies(spark, INDICATORS["delivery_shortfalls"], rows_by_dataset) == (
        4,
        3,
        Decimal("3.5"),
        4,
    )


def test_indicator_scan_prunes_columns_and_partitions(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    registrations = [
        {"id_empresa": "a", "tipo_estado_matricula": status}
        for status in ("CANCELADA", "ACTIVA")
    ]
    snapshots.write(
        PROCESSES,
        create_cleaned_df(spark, PROCESSES, [make_process_row(1, "a")]),
        CUTOFF_DATE,
    )
    snapshots.write(
        REGISTRY, create_cleaned_df(spark, REGISTRY, registrations), CUTOFF_DATE
    )
    input_dfs = {
        dataset: snapshots.as_of(dataset, CUTOFF_DATE)
        for dataset in (PROCESSES, REGISTRY)
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            INDICATORS["inactive_suppliers"].evaluate(input_dfs, CUTOFF_DATE)
        )
    assert re.search(r"PartitionFilters: \[[^]]*= CANCELADA", plan)
    assert "ReadSchema: struct<id_empresa:string,id_nit_empresa:string>" in plan
    assert "desc_contrato" not in plan


def test_indicator_rerun_overwrites_only_its_own_result(spark, tmp_path):
    sources = {"tender_processes": f"{tmp_path}/a", "sensitive_posts": f"{tmp_path}/b"}
    snapshots = Snapshots(spark, sources)
    results_path = f"{tmp_path}/results"
    snapshots.write(
        PROCESSES,
        create_cleaned_df(spark, PROCESSES, [make_process_row(1, "a")]),
        CUTOFF_DATE,
    )
    run_indicator(spark, "concentration", sources, results_path, CUTOFF_DATE)
    with pytest.raises(MissingSnapshot):
        run_indicator(spark, "sensitive_posts", sources, results_path, CUTOFF_DATE)
    for row_count in (1, 2):
        posts_df = create_cleaned_df(
            spark, SENSITIVE_POSTS, [{"id_nit_identificacion": "a"}] * row_count
        )
        snapshots.write(SENSITIVE_POSTS, posts_df, CUTOFF_DATE)
        run_indicator(spark, "sensitive_posts", sources, results_path, CUTOFF_DATE)
    assert collect_sorted_rows(
        read_results(spark, results_path), "cantidad_irregularidades"
    ) == [(0,), (2,)]


@pytest.fixture
def publish(spark, tmp_path):
    def write_and_publish(run_date, table_schema=INDICATOR_TABLE, **overrides):
        row = {
            "cantidad_contratos_irregularidades": 2,
            "nombre_indicador": "name",
            "cantidad_irregularidades": 1,
            "nombre_grupo_indicador": "group",
        }
        partition_dir = tmp_path / f"results/fecha_ejecucion={run_date}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "row.json").write_text(json.dumps(row | overrides))
        paths = (f"{tmp_path}/results", f"{tmp_path}/serving")
        return publish_results(spark, *paths, run_date, table_schema)

    return write_and_publish


@pytest.mark.parametrize(
    "fault",
    [
        {"nombre_indicador": None},
        {"nombre_indicador": "ñ" * 51},
        {"cantidad_irregularidades": None},
        {"cantidad_contratos_totales": 2**31},
    ],
    ids=["no label", "long label", "no count", "huge count"],
)
def test_schema_violation_leaves_serving_table_unchanged(
    spark, tmp_path, publish, fault
):
    publish(CUTOFF_DATE)
    with pytest.raises(SchemaViolation):
        publish(date(2024, 4, 7), **fault)
    serving_df = open_indicator_table(spark, f"{tmp_path}/serving").read()
    assert collect_sorted_rows(serving_df) == [
        ("group", "name", 1, 2, None, None, CUTOFF_DATE)
    ]


def test_publish_handles_long_counts_and_dates_without_results(
    spark, tmp_path, publish
):
    serving_df = publish(
        CUTOFF_DATE,
        INDICATOR_TABLE.with_long_counts(),
        cantidad_contratos_totales=2**40,
    )
    assert collect_sorted_rows(serving_df, "cantidad_contratos_totales") == [(2**40,)]
    paths = (f"{tmp_path}/results", f"{tmp_path}/serving")
    assert publish_results(spark, *paths, date(2024, 4, 7)).isEmpty()


def test_invalid_rows_are_quarantined_unchanged_with_first_validation_error(
    spark, tmp_path
):
    input_df = create_df(
        spark,
        "id_no_contrato string, nombre_grupo_indicador string, nombre_indicador string,"
        " monto_contrato string",
        [
            ("a", " ", "ñ" * 50, " 1.0005"),
            ("", "g", "n" * 101, "x"),
            ("b", "g", "n", "1,5"),
        ],
    )
    counts_df = validate_and_load(
        input_df, ALERT_TABLE, f"{tmp_path}/serving", f"{tmp_path}/aside"
    )
    assert collect_sorted_rows(counts_df) == [
        ("accepted", 1),
        ("bad_amount", 1),
        ("missing", 1),
    ]
    serving_df = VersionedTable(spark, f"{tmp_path}/serving", ALERT_TABLE.struct).read()
    assert collect_sorted_rows(serving_df, "id_no_contrato", "monto_contrato") == [
        ("a", Decimal("1.001"))
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/data/*")
    assert collect_sorted_rows(quarantined_df, "monto_contrato", "verdict") == [
        ("1,5", "bad_amount"),
        ("x", "missing"),
    ]
