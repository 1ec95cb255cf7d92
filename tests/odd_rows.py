"""Generate a test archive with edge-case rows. All values, including corrupted ones, are synthetic.

Values are sampled from small pools to produce duplicate keys, ties and skew toward one supplier.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenderlens.indicators.job import get_input_datasets
from tests.support import get_data_dir

BLANKS = [None, "", "  "]
PARTY_IDS = ["900"] * 6 + [
    " 900 ",
    "0900",
    "900-4",
    "901",
    "902",
    "903",
    "904",
    "905",
    "10",
    "é",
]
PLACEHOLDERS = ["No Definido", "No Adjudicado"]
NAMES = [
    "Obras Peñón SAS",
    " OBRAS PEÑÓN SAS ",
    "OBRAS PENON S.A.S.",
    "OBRAS PEÑÓN SAS\t",
    "OBRAS  PEÑÓN SA",
    "obras pe�ón sas",
    "Ana Díaz Luna",
    "ANA DÍAZ LUNA",
    "ANA",
    "No Definido",
]
NUMBERS = [
    "100",
    "100",
    "100.00",
    "9",
    "10",
    "-5",
    "0",
    "1e2",
    ".5",
    "7.",
    "0.0005",
    "-0.0005",
]
INVALID_NUMBERS = ["1,250", "$ 3", "12\t", "9" * 40, "NaN", "٣"]
SERIALS = [str(1_000_000 + n) for n in range(45)] + ["123456780", "123456781", ""]
TEXTS = [
    'a, "b"\nc',
    "x\r\ny",
    "back\\slash\\",
    "\ttab\t",
    "Selección: 50%/a=b",
    "ñ" * 51,
    "05",
]
TIME_STRINGS = [" 00:00:00", " 23:59:59", " 12:00:00", " 24:00:00", ""]
SLASH_DATE_STRINGS = [
    "03/04/2024",
    "3/4/2024",
    "03/05/2024",
    "12/11/2022",
    "02/30/2023",
    "3/4/24",
    "1/1/0000",
]

VALUE_POOLS = {
    "fecha_corte_datos": [date(2024, 3, 17), date(2024, 3, 24), date(2024, 3, 31)],
    "company_registry.fecha_actualizacion": [
        f"2024/03/04{time_str}" for time_str in TIME_STRINGS
    ],
    "company_registry.fecha_": [
        "20240304",
        "20230101",
        "19590101",
        "19581231",
        "20230230",
        "0",
    ],
    "contract_deliveries.fecha_": [
        f"{year}-03-04 10:00:00{fraction}"
        for year in ("2024", "0218", "0217")
        for fraction in (".1", ".9999999", ".12345678", "")
    ],
    "unfinished_works.fecha_": [
        "2023-05-17",
        "2023-05-17T10:00:00",
        "2023-5-17",
        "2023-13-01",
    ],
    "vinculacion|sanacion|modificacion": [
        date_str + time_str
        for date_str in SLASH_DATE_STRINGS[:4]
        for time_str in TIME_STRINGS
    ],
    "fecha_": SLASH_DATE_STRINGS,
    "cant_registros": [None, None, "", " ", "2", "x"],
    r"\.(monto|cant|cantidad|numero|porc?)_|id_(departamento|ciudad|sector)": NUMBERS
    + INVALID_NUMBERS,
    "unfinished_works.id_nit_entidad": ["NIT 610.000.186-4", "N/A", "#12�\t3ñ"],
    "id_nit_entidad|id_camara|categoria": ["1", "1", "1", "2", "01"],
    "id_matricula": [str(n) for n in range(20)],
    "id_nit_|id_empresa|id_proveedor|id_rol": PARTY_IDS + PLACEHOLDERS,
    "id_portafolio|id_proceso_compra": [f"P{n}" for n in range(14)] + ["P0"] * 7,
    "id_proceso": [f"CO1.REQ.{serial}" for serial in SERIALS],
    "id_contrato": [f"CO1.PCCNTR.{serial}" for serial in SERIALS],
    "tipo_estado_matricula": [
        "CANCELADA",
        " CANCELADA ",
        "Cancelada",
        "ACTIVA",
        "ACTIVA",
    ],
    r"\.nombre_": NAMES,
    "": TEXTS,
}

MALFORMED_PAYLOADS = [
    "",
    "null",
    "{}",
    "[1]",
    "{'event_date': '2024-04-03'}",
    '{"event_date": "20',
]


def write_archive(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write each table as a directory with two Parquet files: sample rows and edge-case rows."""
    rng = random.Random(seed)
    for name in [
        *(d.name for d in get_input_datasets()),
        "contract_events",
        "contract_messages",
    ]:
        sample = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            _rows(rng, name, sample.column_names), sample.schema
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part, table in (("sample", sample), ("odd", edge_cases)):
            pq.write_table(
                table[:0] if empty else table,
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def generate_edge_case_events(
    count: int, seed: int = 7, start_date: date = date(2024, 3, 30)
) -> list[dict]:
    """Generate three days of events for a few contracts in arrival order, many late or mistimed."""
    rng = random.Random(seed)
    start_time = datetime.combine(start_date, datetime.min.time())
    event_dates = [start_date + timedelta(days=n) for n in (0, 1, 1, 2)] + [None]
    event_times = ["000000", "120000", "120459", "120500", "235959", "240000", "930"]
    contract_ids = [f"C{n}" for n in range(30)] + ["C0"] * 12 + [" C0", None]
    return [
        {
            "sequence_no": 3 * index,
            "arrived_at": start_time + timedelta(days=3) * index / count,
            "event_date": rng.choice(event_dates),
            "event_time": rng.choice(event_times),
            "id_no_contrato": rng.choice(contract_ids),
            "id_nit_entidad": rng.choice(["1", "1", "1", "2", None]),
            "id_nit_proveedor": rng.choice(PARTY_IDS + PLACEHOLDERS + BLANKS),
            "id_nit_empresa": rng.choice(PARTY_IDS + BLANKS),
            "id_portafolio": "7",
            "nombre_proveedor": rng.choice(NAMES + BLANKS),
            "nombre_responsable_fiscal": rng.choice(NAMES + BLANKS),
            "monto_contrato": rng.choice([Decimal("1.005"), Decimal(20), None]),
        }
        for index in range(count)
    ]


def _rows(rng: random.Random, table_name: str, columns: list[str]) -> list[dict]:
    if table_name == "contract_events":
        return generate_edge_case_events(150, rng.randrange(1000))
    if table_name == "contract_messages":
        events = generate_edge_case_events(150, rng.randrange(1000), date(2024, 4, 2))
        return [_build_message(rng, event) for event in events]
    is_large = table_name.startswith(("tender", "company", "contract"))
    rows = [
        {column: _sample_value(rng, f"{table_name}.{column}") for column in columns}
        for _ in range(160 if is_large else 24)
    ]
    return rows + rows[:10]


def _sample_value(rng: random.Random, column: str) -> object:
    pool = next(
        pool for pattern, pool in VALUE_POOLS.items() if re.search(pattern, column)
    )
    return rng.choice(BLANKS if "corte" not in column and rng.random() < 0.12 else pool)


def _build_message(rng: random.Random, event: dict) -> dict:
    envelope = {name: event.pop(name) for name in ("sequence_no", "arrived_at")}
    event["monto_contrato"] = rng.choice([12.5, "3.0005", "1,250", " 4", 7, None, True])
    event["id_nit_entidad"] = rng.choice([1, "1", None])
    event["extra"] = {"event_date": "1999-01-01"}
    fields = rng.sample(sorted(event.items()), len(event) - 1)
    payload = json.dumps(dict(fields), default=str, ensure_ascii=rng.random() < 0.5)
    corrupted_payloads = [
        payload[:-1],
        payload + "x",
        payload + payload,
        f"[{payload}]",
        f"{payload},1]",
    ]
    if rng.random() < 0.2:
        payload = rng.choice(MALFORMED_PAYLOADS + corrupted_payloads)
    return {**envelope, "shard_key": "a", "payload": payload}
