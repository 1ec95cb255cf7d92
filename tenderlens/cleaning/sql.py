"""Reference implementation of the cleaning rules in DuckDB SQL over the raw export tables.

The ``sql`` modules define each job's expected output, favoring clarity over performance. The
tests compare the Spark results against them.
"""


def text(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def number(value: str, data_type: str = "DECIMAL(30, 3)") -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_valid = f"regexp_full_match({value}, '{pattern}')"
    return f"CASE WHEN {is_valid} THEN try_cast({value} AS {data_type}) END"


def parse_datetime(
    value: str, pattern: str, layout: str, data_type: str = "TIMESTAMP"
) -> str:
    parsed = f"try_strptime({value}, '{layout}')"
    is_valid = f"regexp_full_match({value}, '{pattern}') AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed}::{data_type} END"


def month_first_date(value: str) -> str:
    return parse_datetime(value, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y", "DATE")


def day_first_date(value: str) -> str:
    return parse_datetime(value, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y", "DATE")


def parse_iso_date(value: str) -> str:
    return parse_datetime(value, r"\d{4}-\d\d-\d\d", "%Y-%m-%d", "DATE")


def register_date(value: str) -> str:
    parsed = parse_datetime(value, r"\d{8}", "%Y%m%d", "DATE")
    return f"CASE WHEN {value} >= '1959' THEN {parsed} END"


def slashed_time(value: str, layout: str = "%m/%d/%Y") -> str:
    pattern = r"\d{4}/\d\d/\d\d" if layout.startswith("%Y") else r"\d\d/\d\d/\d{4}"
    return parse_datetime(value, pattern + r" \d\d:\d\d:\d\d", f"{layout} %H:%M:%S")


def fractional_time(value: str) -> str:
    parsed = parse_datetime(
        f"left({value} || '00000', 26)", ".*", "%Y-%m-%d %H:%M:%S.%f"
    )
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,7}"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {parsed} END"


def integer_part(value: str) -> str:
    return f"try_cast(trunc({number(value, 'DECIMAL(38, 20)')}) AS INTEGER)"


def upper(value: str) -> str:
    return f"upper({value})"


def _build_typed_query(table: str, has_loads: bool = False, **parsers) -> str:
    """Build a query that trims all string columns, then applies the per-column parsers."""
    cut_date = (
        "fecha_corte_datos" if has_loads else "DATE '2024-03-31' AS fecha_corte_datos"
    )
    columns = "COLUMNS(* EXCLUDE (fecha_corte_datos))" if has_loads else "COLUMNS(*)"
    parsed_columns = ", ".join(
        f"{parse(column)} AS {column}" for column, parse in parsers.items()
    )
    return f"SELECT * REPLACE ({parsed_columns}) FROM (SELECT {text(columns)}, {cut_date} FROM {table})"


TYPED_PROCESSES = _build_typed_query(
    "tender_processes",
    nombre_proveedor=upper,
    fecha_publicacion=month_first_date,
    fecha_actualizacion=month_first_date,
    fecha_recep_resp=month_first_date,
    fecha_adjudicacion=month_first_date,
    monto_precio_base=number,
    monto_total_adjudicado=number,
)

TYPED_OFFERS = _build_typed_query(
    "tender_offers",
    nombre_proveedor=upper,
    fecha_registro_oferta=day_first_date,
    monto_oferta=number,
)

TYPED_REGISTRY = _build_typed_query(
    "company_registry",
    has_loads=True,
    nombre_camara=upper,
    nombre_razon_social=upper,
    nombre_rep_leg=upper,
    fecha_matricula=register_date,
    fecha_ultima_renovacion=register_date,
    fecha_vigencia=register_date,
    fecha_cancelacion=register_date,
    fecha_actualizacion=lambda value: slashed_time(value, "%Y/%m/%d"),
)

TYPED_EXPOSED_PERSONS = _build_typed_query(
    "exposed_persons",
    has_loads=True,
    nombre_pep=upper,
    fecha_vinculacion=slashed_time,
    fecha_desvinculacion=slashed_time,
)

TYPED_SENSITIVE_POSTS = _build_typed_query(
    "sensitive_posts",
    nombre_empleado=upper,
    tipo_nombramiento=lambda value: f"coalesce({value}, 'NO DEFINIDO')",
    monto_asignacion_salarial=lambda value: number(f"replace({value}, ',', '')"),
    fecha_vinculacion=slashed_time,
)

TYPED_UNFINISHED_WORKS = _build_typed_query(
    "unfinished_works",
    id_nit_entidad=lambda value: (
        rf"nullif(regexp_replace({value}, '[A-Za-z \t\x{{FFFD}}_/.,*-]', '', 'g'), '')"
    ),
    id_departamento=lambda value: f"{integer_part(value)}::VARCHAR",
    id_ciudad=lambda value: f"{integer_part(value)}::VARCHAR",
    id_sector=lambda value: f"{integer_part(value)}::VARCHAR",
    fecha_acta=lambda value: parse_iso_date(f"left({value}, 10)"),
    fecha_modificacion=lambda value: parse_iso_date(f"left({value}, 10)"),
    monto_contrato=number,
    monto_presupuesto_total=number,
    numero_dias_plazo=integer_part,
    por_ultimo_avance=lambda value: number(value, "DECIMAL(7, 4)"),
    numero_area_contratada=lambda value: number(value, "DECIMAL(10, 5)"),
    numero_latitud_inicial=lambda value: number(value, "DECIMAL(10, 5)"),
    numero_longitud_inicial=lambda value: number(value, "DECIMAL(10, 5)"),
)

TYPED_FISCAL_LIABILITIES = """
    SELECT * REPLACE (NULL::INTEGER AS cant_registros_responsable_fiscal),
           DATE '2024-03-31' AS fecha_corte_datos
    FROM (SELECT nullif(COLUMNS(*), '') FROM fiscal_liabilities
          WHERE coalesce(cant_registros_responsable_fiscal, '') = '')
"""

TYPED_CANCELLED_CONTRACTS = _build_typed_query(
    "cancelled_contracts",
    nombre_proveedor=upper,
    nombre_representante_legal=upper,
    fecha_firma=day_first_date,
    fecha_inicio_contrato=day_first_date,
    fecha_fin_contrato=day_first_date,
    monto_contrato=number,
    monto_pagado=number,
    monto_pendiente_pago=number,
    fecha_modificacion=lambda value: slashed_time(value, "%d/%m/%Y"),
)

TYPED_DELIVERIES = _build_typed_query(
    "contract_deliveries",
    porc_avance_esper=lambda value: number(value, "DECIMAL(7, 4)"),
    fecha_entrega_esperada=fractional_time,
    fecha_entrega_real=lambda value: (
        f"CASE WHEN year({fractional_time(value)}) NOT IN (18, 202, 218, 219, 221)"
        f" THEN {fractional_time(value)} END"
    ),
    fecha_creacion=fractional_time,
)

TYPED_SANCTIONS = _build_typed_query(
    "supplier_sanctions",
    nombre_entidad=upper,
    nombre_contratista_sancionado=upper,
    monto_sancion=number,
    monto_sancion_pagado=number,
    fecha_registro_sanacion=slashed_time,
)


def _build_parse_failures_query(table: str, typed_query: str) -> str:
    audited_columns = "COLUMNS('^(fecha|monto)_')"
    return f"""
        SELECT '{table}' AS dataset, column_name, total AS total_rows,
               total - filled AS blank_rows, parsed AS parsed_rows, filled - parsed AS lost_rows
        FROM (UNPIVOT (SELECT count(*) AS total, count({text(audited_columns)}) FROM {table})
              ON {audited_columns} INTO NAME column_name VALUE filled)
        JOIN (UNPIVOT (SELECT count({audited_columns}) FROM ({typed_query}))
              ON {audited_columns} INTO NAME column_name VALUE parsed) USING (column_name)
    """


PARSE_FAILURES = " UNION ALL ".join(
    [
        _build_parse_failures_query("tender_processes", TYPED_PROCESSES),
        _build_parse_failures_query("tender_offers", TYPED_OFFERS),
        _build_parse_failures_query("cancelled_contracts", TYPED_CANCELLED_CONTRACTS),
        _build_parse_failures_query("contract_deliveries", TYPED_DELIVERIES),
    ]
)
