import csv
import json
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tenderlens.cleaning import datasets
from tenderlens.cleaning.job import run_cleaning
from tenderlens.sources.files import has_file_larger_than
from tenderlens.sources.json_arrays import read_json
from tenderlens.sources.landing import ExportFormat, IncompleteExport, LandedExport
from tenderlens.sources.quoted_csv import read_csv
from tenderlens.sources.snapshots import Snapshots
from tests.downloads import write_csv_export, write_json_export
from tests.support import CUTOFF_DATE, rows_read_by_stage, settings, collect_sorted_rows

PARAMETRIZE_FILE_SPLITTING = pytest.mark.parametrize(
    "max_unsplit_bytes", [1, 10**9], ids=["split", "whole"]
)


@pytest.fixture
def export(tmp_path):
    def make_export(dataset, export_format=ExportFormat.CSV, cut_date=CUTOFF_DATE):
        return LandedExport(f"{tmp_path}/landing", dataset, cut_date, export_format)

    return make_export


@pytest.fixture
def run(spark, tmp_path):
    def clean_export(landed, **options):
        args = (landed.zone, f"{tmp_path}/typed", landed.dataset.name, landed.cut_date)
        return run_cleaning(spark, *args, export_format=landed.export_format, **options)

    return clean_export


def test_preserves_special_characters_in_values_and_partition_names(
    export, run, tmp_path
):
    landed = export(datasets.OFFERS)
    texts = [
        'a, "b"\r\nc\\',
        "Selección: con/sin 50%",
        "007",
        None,
        "ñ" * 150,
        "/" * 90,
    ]
    write_csv_export(
        landed, [{"desc_oferta": text, "tipo_contratacion": text} for text in texts]
    )
    stored_rows = collect_sorted_rows(run(landed), "desc_oferta", "tipo_contratacion")
    assert set(stored_rows) == {(text, text) for text in texts}
    snapshot_dir = tmp_path / f"typed/tender_offers/fecha_corte_datos={CUTOFF_DATE}"
    assert (snapshot_dir / "tipo_contratacion=007").is_dir()


def test_rerun_overwrites_only_affected_partitions(spark, export, run, tmp_path):
    previous = export(datasets.OFFERS, cut_date=date(2024, 3, 24))
    current = export(datasets.OFFERS)
    for landed, rows in (
        (previous, [("old", "A")]),
        (current, [("first", "A"), ("kept", "B")]),
        (current, [("second", "A")]),
    ):
        write_csv_export(
            landed,
            [
                {"id_oferta": offer_id, "tipo_contratacion": partition}
                for offer_id, partition in rows
            ],
        )
        run(landed)
    stored_df = Snapshots(spark, f"{tmp_path}/typed").all_loads(datasets.OFFERS)
    assert collect_sorted_rows(stored_df, "id_oferta") == [
        ("kept",),
        ("old",),
        ("second",),
    ]


def test_cleaning_requires_completion_marker(export, run, tmp_path):
    with pytest.raises(IncompleteExport):
        run(export(datasets.REGISTRY, ExportFormat.API), wait_seconds=0.05)
    assert not (tmp_path / "typed").exists()


@pytest.mark.parametrize(
    "header",
    [
        " Codigo Proveedor Objeto de la Multa",
        "CODIGO PROVEEDOR OBJETO DE LA MULTA",
        "id_contratista",
    ],
)
def test_header_matching_ignores_spaces_and_case(export, run, header):
    landed = export(datasets.SANCTIONS)
    write_csv_export(landed, [{"id_contratista": "40"}], {"id_contratista": header})
    assert collect_sorted_rows(run(landed), "id_contratista") == [("40",)]


def test_renamed_field_requires_explicit_mapping(export, run):
    landed = export(datasets.SANCTIONS)
    write_csv_export(
        landed, [{"monto_sancion": "5"}], {"monto_sancion": "Importe (M.N.)"}
    )
    with pytest.raises(ValueError, match="no field 'Valor'"):
        run(landed)
    mapped_df = run(landed, field_names={"monto_sancion": "Importe (M.N.)"})
    assert collect_sorted_rows(mapped_df, "monto_sancion") == [(Decimal(5),)]


@pytest.mark.parametrize("export_format", [ExportFormat.CSV, ExportFormat.JSON])
def test_infers_undeclared_field_types_from_names(
    spark, export, run, tmp_path, export_format
):
    landed = export(datasets.CANCELLED_CONTRACTS, export_format)
    row = {
        "Valor Facturado": " 7.5",
        "Fecha de Fin": "2/3/2024",
        "Días": " 04",
        "Es Pyme": "Si",
    }
    row["Nacionalidad Representante Legal"] = "Perú"
    if export_format == ExportFormat.CSV:
        write_csv_export(landed, [row], {header: header for header in row})
    else:
        write_json_export(landed, [row])
    run(landed, field_names={"tipo_marca_pyme": "Es Pyme"})
    stored_df = Snapshots(spark, f"{tmp_path}/typed").all_columns(
        landed.dataset, CUTOFF_DATE
    )
    assert stored_df.drop(*landed.dataset.schema.names).first().asDict() == {
        "dias": "04",
        "fecha_de_fin": date(2024, 3, 2),
        "nacionalidad_representante_legal": "PERÚ",
        "tipo_marca_pyme": "Si",
        "valor_facturado": Decimal("7.5"),
    }


@pytest.mark.parametrize(
    "dataset", [datasets.PROCESSES, datasets.ANNUAL_PLAN], ids=repr
)
def test_parses_iso_dates_and_nested_urls_from_api_export(export, run, dataset):
    landed = export(dataset, ExportFormat.API)
    process = {
        "fecha_de_publicacion_del": "2023-05-17T00:00:00.000",
        "urlproceso": {"url": " https://portal.example/1 "},
        "nit_entidad": 12,
        "fase": "Selección: lista corta",
    }
    write_json_export(landed, [process, {}])
    columns = ("fecha_publicacion", "desc_url_proceso", "id_nit_entidad", "tipo_fase")
    assert collect_sorted_rows(run(landed), *columns) == [
        (None, None, None, None),
        (date(2023, 5, 17), "https://portal.example/1", "12", "Selección: lista corta"),
    ]


def test_unfinished_works_uses_custom_rules_for_undeclared_fields(
    spark, export, run, tmp_path
):
    landed = export(datasets.UNFINISHED_WORKS)
    row = {
        "": "1",
        "NIT_2001": "NIT 8.9-1",
        "AREA_PREDIO_2000": "1.5",
        "FECHA_2003": "2020-05-17",
    }
    write_csv_export(landed, [row], {header: header for header in row})
    run(landed)
    stored_df = spark.read.parquet(f"{tmp_path}/typed/unfinished_works")
    assert collect_sorted_rows(
        stored_df, "campo_21", "nit_2001", "area_predio_2000", "fecha_2003"
    ) == [("1", "891", Decimal("1.5"), date(2020, 5, 17))]


def test_cleans_store_orders_from_api_export(export, run):
    landed = export(datasets.STORE_ORDERS, ExportFormat.API)
    write_json_export(landed, [{"fecha": "2023-05-17T14:30:00", "estado": " "}])
    assert collect_sorted_rows(
        run(landed), "fecha_orden_compra", "tipo_estado_orden"
    ) == [(datetime(2023, 5, 17, 14, 30), "NoDefinido")]


def test_sanctions_json_export_uses_csv_headers(export, run):
    landed = export(datasets.SANCTIONS, ExportFormat.JSON)
    sanction = {
        " Codigo Proveedor Objeto de la Multa": "40",
        "Fecha Evento": "05/17/2023 01:02:03",
    }
    write_json_export(landed, [sanction])
    assert collect_sorted_rows(
        run(landed), "id_contratista", "fecha_registro_sanacion"
    ) == [("40", datetime(2023, 5, 17, 1, 2, 3))]


def test_suppliers_are_partitioned_by_creation_year(export, run):
    landed = export(datasets.REGISTERED_SUPPLIERS)
    write_csv_export(
        landed, [{"fecha_creacion": "12/31/2019"}, {"fecha_creacion": "never"}]
    )
    assert collect_sorted_rows(run(landed), "fecha_anio_creacion") == [(None,), (2019,)]


def test_truncated_json_fails_and_preserves_snapshot(spark, export, run, tmp_path):
    landed = export(datasets.REGISTRY, ExportFormat.API)
    write_json_export(landed, [{"nit": "1"}, {"nit": "2"}])
    run(landed)
    Path(landed.path).write_text('[{"nit": "3"}, {"ni')
    with pytest.raises(Exception, match="not one whole JSON array"):
        run(landed)
    stored_df = Snapshots(spark, f"{tmp_path}/typed").latest(datasets.REGISTRY)
    assert collect_sorted_rows(stored_df, "id_nit_empresa") == [("1",), ("2",)]


def test_truncated_csv_fails_and_preserves_snapshot(spark, export, run, tmp_path):
    landed = export(datasets.SANCTIONS)
    write_csv_export(
        landed, [{"numero_version": "1"}, {"numero_version": "cut, short"}]
    )
    run(landed)
    Path(landed.path).write_bytes(Path(landed.path).read_bytes()[:-5])
    with pytest.raises(Exception, match="ends inside a quoted value"):
        run(landed)
    stored_df = Snapshots(spark, f"{tmp_path}/typed").latest(datasets.SANCTIONS)
    assert collect_sorted_rows(stored_df, "numero_version") == [("1",), ("cut, short",)]


def test_field_without_header_is_named_by_position(spark, tmp_path):
    (tmp_path / "works.csv").write_text(",COD_OBRA\n1,753\n", encoding="utf-8-sig")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path)), "campo_1", "COD_OBRA"
    ) == [("1", "753")]


@PARAMETRIZE_FILE_SPLITTING
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_rows(spark, tmp_path, line_end, max_unsplit_bytes):
    rng = random.Random(5)
    values = ["plain", " é ", "a,b", '"', '""\n""', "x\r\ny", "\n\n", "#", "\\", None]
    values.append("a value longer than a block\n" * 40)
    rows = [(str(n), rng.choice(values), rng.choice(values)) for n in range(300)]
    for filename, file_rows in (("a.csv", rows[:200]), ("b.csv", rows[200:])):
        with open(tmp_path / filename, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("No.", " b", "c"), *file_rows]
            )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv(spark, str(tmp_path), max_unsplit_bytes)
        assert df.columns == ["No.", " b", "c"]
        assert collect_sorted_rows(df) == sorted(rows, key=lambda row: row[0])


@PARAMETRIZE_FILE_SPLITTING
def test_quotes_in_unquoted_values_are_literal_even_in_unnamed_column(
    spark, tmp_path, max_unsplit_bytes
):
    csv_text = ',item\n1,TUBO 3" PVC\n2,"a\n"\n3" x 4",b\n5",",\n6,c\n"\n7,1/2"'
    (tmp_path / "works.csv").write_text(csv_text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9"}):
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path), max_unsplit_bytes), "campo_1", "item"
        ) == [
            ("1", 'TUBO 3" PVC'),
            ("2", "a\n"),
            ('3" x 4"', "b"),
            ('5"', ",\n6,c\n"),
            ("7", '1/2"'),
        ]


@PARAMETRIZE_FILE_SPLITTING
@pytest.mark.parametrize(
    ("files", "fault"),
    [
        (['a,b\n1,x\n2,"cut\nsho'], "ends inside a quoted value"),
        (["a,b\n1,2\n", "b,a\n2,1\n"], "different headers"),
    ],
)
def test_rejects_csv_with_unclosed_quote_or_mismatched_headers(
    spark, tmp_path, files, fault, max_unsplit_bytes
):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=fault):
        read_csv(spark, str(tmp_path), max_unsplit_bytes).collect()


def test_large_csv_shuffles_only_block_boundary_fragments(spark, tmp_path):
    (tmp_path / "large.csv").write_text("a,b\n" + '1,"x\ny"\n' * 3000)
    (tmp_path / "small.csv").write_text("a,b\n2,z\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "6001"}):
        df = read_csv(spark, str(tmp_path), max_unsplit_bytes=100)
    assert collect_sorted_rows(df.groupBy("a", "b").count()) == [
        ("1", "x\ny", 3000),
        ("2", "z", 1),
    ]
    fragments_df = spark.read.parquet(
        *(file for file in df.inputFiles() if file.endswith(".parquet"))
    )
    assert fragments_df.filter("leads OR NOT ends").count() <= 2 * 4


@PARAMETRIZE_FILE_SPLITTING
@pytest.mark.parametrize(
    "layout",
    [{"indent": 2}, {"separators": (",", ":")}, {"separators": ("\r\n,", ":")}],
    ids=["pretty", "one line", "leading commas"],
)
def test_reads_json_array_regardless_of_formatting(
    spark, tmp_path, layout, max_unsplit_bytes
):
    rng = random.Random(6)
    values = ["},{", '"}', "\\", '\\"{', "\u2028]", "", "a\nb", "}{" * 300]
    records = [
        {"a": rng.choice(values), "b": {"url": rng.choice(values)}} for _ in range(60)
    ]
    records += [{}, {"c": "only here"}]
    path = tmp_path / "download.json"
    schema = StructType.fromDDL("a string, b struct<url string>")
    path.write_bytes(
        json.dumps(records, ensure_ascii=False, **layout).encode("utf-8-sig")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_json(spark, str(path), schema, True, max_unsplit_bytes)
    expected = [
        (row.get("a"), row.get("b", {}).get("url"), row.get("c")) for row in records
    ]
    assert Counter(collect_sorted_rows(df, "a", "b.url", "c")) == Counter(expected)
    assert (len(df.inputFiles()) > 3) == (max_unsplit_bytes == 1)


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_large_file_and_staged_records_are_each_scanned_once(spark, tmp_path, kind):
    row_count, padding = 6000, "x" * 4000
    records = [{"a": f"{n}\n{padding}", "b": {"url": "u"}} for n in range(row_count)]
    csv_text = "a\n" + "".join(f'"{row["a"]}"\n' for row in records)
    (tmp_path / "download").write_text(
        csv_text if kind == "csv" else json.dumps(records)
    )
    schema = StructType.fromDDL("a string")
    two_partitions = settings(spark, {"spark.sql.files.minPartitionNum": "2"})
    with two_partitions, rows_read_by_stage(spark) as stage_row_counts:
        path = str(tmp_path)
        df = read_csv(spark, path) if kind == "csv" else read_json(spark, path, schema)
        assert collect_sorted_rows(df) == sorted((row["a"],) for row in records)
    # Each row counts as three input records: two source fragments and one staged record.
    assert 3 * row_count <= sum(stage_row_counts) < 3.5 * row_count


def test_ambiguous_json_block_boundaries_preserve_all_rows(spark, tmp_path):
    """Read JSON-like strings and nested objects that span blocks, mixed with duplicates and nulls."""
    nested_record = {"a": "deep", "b": [{"c": {"d": {"e": n}}} for n in range(80)]}
    records = [
        {"a": "},{" * 400},
        {"a": "1"},
        {"a": "1"},
        nested_record,
        {"a": None},
        {},
        {"a": ""},
    ] * 3
    (tmp_path / "odd.json").write_text(json.dumps(records))
    (tmp_path / "plain.json").write_text(json.dumps([{"a": "2"}] * 100))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_json(
            spark, str(tmp_path), StructType.fromDDL("a string"), max_unsplit_bytes=1
        )
    assert Counter(collect_sorted_rows(df)) == Counter(
        [(row.get("a"),) for row in records] + [("2",)] * 100
    )


def test_detects_large_file_without_scanning(spark, tmp_path):
    for page, size in enumerate((0, 10, 20, 10)):
        (tmp_path / f"page={page}").mkdir()
        (tmp_path / f"page={page}/part.json").write_text(" " * size)
    with rows_read_by_stage(spark) as stage_row_counts:
        assert has_file_larger_than(spark, str(tmp_path), 19)
        assert has_file_larger_than(spark, f"{tmp_path}/page=1/part.json", 9)
        assert not has_file_larger_than(spark, str(tmp_path), 20)
    assert stage_row_counts == []


def test_ignores_large_hidden_file(spark, tmp_path):
    (tmp_path / "page.json").write_text('[{"a": "1"}, {"a": "1"}, {"a": null}, {}]')
    (tmp_path / ".draft").write_text(json.dumps([{"a": "2"}] * 20))
    df = read_json(
        spark, str(tmp_path), StructType.fromDDL("a string"), max_unsplit_bytes=100
    )
    assert collect_sorted_rows(df) == [(None,), (None,), ("1",), ("1",)]


def test_reads_mixed_size_json_pages_without_precision_loss(spark, tmp_path):
    number_text = "1.234567890123456789012e20"
    pages = [
        "[]",
        f'[{{"a": {number_text}}}]',
        f'[{{"a": {number_text}}}{" " * 50}]',
        f"[{' ' * 50}]",
    ]
    for index, page in enumerate(pages):
        (tmp_path / f"{index}.json").write_text(page)
    df = read_json(
        spark, str(tmp_path), StructType.fromDDL("a string"), max_unsplit_bytes=45
    )
    assert collect_sorted_rows(df) == [(number_text,)] * 2


@PARAMETRIZE_FILE_SPLITTING
@pytest.mark.parametrize(
    "text",
    ['[{"a":1}]\n[{"a":2}]', '{"a":1}\n{"a":2}\n', '[{"a":1},{"a":2}', '[{"a":"}]'],
    ids=["appended pages", "JSON lines", "cut after an object", "cut in a string"],
)
def test_json_input_must_be_single_complete_array(
    spark, tmp_path, text, max_unsplit_bytes
):
    (tmp_path / "download.json").write_text(text)
    schema = StructType.fromDDL("a string")
    with pytest.raises(Exception, match="not one whole JSON array"):
        read_json(
            spark, str(tmp_path), schema, max_unsplit_bytes=max_unsplit_bytes
        ).collect()
