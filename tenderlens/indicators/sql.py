"""DuckDB SQL implementations of the indicators, using row-level joins without pre-aggregation."""

from tenderlens.cleaning.sql import (
    TYPED_CANCELLED_CONTRACTS,
    TYPED_DELIVERIES,
    TYPED_EXPOSED_PERSONS,
    TYPED_FISCAL_LIABILITIES,
    TYPED_OFFERS,
    TYPED_PROCESSES,
    TYPED_REGISTRY,
    TYPED_SANCTIONS,
    TYPED_SENSITIVE_POSTS,
    TYPED_UNFINISHED_WORKS,
    number,
    text,
)

RUN_DATE = "DATE '2024-03-31'"
VALID_SUPPLIER_FILTER = "id_nit_proveedor NOT IN ('No Definido', 'No Adjudicado')"


def _build_latest_records_query(key: str) -> str:
    return f"""
        SELECT *, year(fecha_publicacion)::INTEGER AS publication_year,
               count(*) OVER (PARTITION BY {key}) AS source_rows
        FROM ({TYPED_PROCESSES})
        QUALIFY row_number() OVER (
            PARTITION BY {key}
            ORDER BY fecha_actualizacion DESC, monto_precio_base DESC, id_nit_proveedor DESC,
                     nombre_proveedor DESC, id_nit_entidad DESC, fecha_publicacion DESC,
                     id_portafolio DESC, monto_total_adjudicado DESC, id_codigo_categoria DESC) = 1
    """


CURRENT_PROCESSES = _build_latest_records_query("id_proceso")
CURRENT_PORTFOLIOS = _build_latest_records_query("id_portafolio")

AWARD_GROUPS = f"""
    SELECT id_nit_entidad, id_nit_proveedor, publication_year, count(*) AS awards,
           sum(monto_precio_base)::DECIMAL(30, 3) AS amount
    FROM ({CURRENT_PROCESSES}) WHERE {VALID_SUPPLIER_FILTER} GROUP BY ALL
"""


def watchlist(
    registry_snapshot_date: str = RUN_DATE, exposed_snapshot_date: str = RUN_DATE
) -> str:
    return f"""
        SELECT list_name, match_value, match_kind, count(*) AS entries FROM (
            SELECT 'inactive' AS list_name, 'id' AS match_kind,
                   unnest(list_distinct([id_nit_empresa, id_empresa])) AS match_value
            FROM ({TYPED_REGISTRY})
            WHERE tipo_estado_matricula = 'CANCELADA' AND fecha_corte_datos = {registry_snapshot_date}
            UNION ALL SELECT 'exposed', 'id', id_nit_pep FROM ({TYPED_EXPOSED_PERSONS})
            WHERE fecha_corte_datos = {exposed_snapshot_date}
            UNION ALL SELECT 'post', 'id', id_nit_identificacion FROM ({TYPED_SENSITIVE_POSTS})
            UNION ALL SELECT 'cancelled', 'id', nullif(id_nit_rep_legal, 'No Definido')
            FROM ({TYPED_CANCELLED_CONTRACTS})
            UNION ALL SELECT 'fined', 'name', nombre_contratista_sancionado FROM ({TYPED_SANCTIONS})
            UNION ALL SELECT 'works', 'name', upper(nombre_rol_1) FROM ({TYPED_UNFINISHED_WORKS})
            UNION ALL SELECT 'fiscal', 'name', upper({text("nombre_responsable_fiscal")})
            FROM ({TYPED_FISCAL_LIABILITIES}))
        WHERE match_value IS NOT NULL GROUP BY ALL
    """


WATCHLIST = watchlist()


def _result(group: str, name: str, metrics_query: str, run_date: str = RUN_DATE) -> str:
    """Map a query returning hits, contracts, amount and total (in order) to the result schema."""
    return f"""
        SELECT '{group}' AS nombre_grupo_indicador, '{name}' AS nombre_indicador,
               coalesce(hits, 0)::BIGINT AS cantidad_irregularidades,
               coalesce(contracts, 0)::BIGINT AS cantidad_contratos_irregularidades,
               try_cast(amount AS DECIMAL(30, 3)) AS monto_total_irregularidades,
               total::BIGINT AS cantidad_contratos_totales, {run_date} AS fecha_ejecucion
        FROM ({metrics_query}) AS tallies (hits, contracts, amount, total)
    """


_TOTAL_ROW_COUNT = "(SELECT count(*) FROM tender_processes)"

CONCENTRATION = _result(
    "otros indicadores",
    "abuso de la contratación",
    f"""SELECT count(*) FILTER (awards >= 3), sum(awards) FILTER (awards >= 3),
               sum(amount) FILTER (awards >= 3), count(*)
        FROM ({AWARD_GROUPS})""",
)

OFFER_PAIRS = f"""
    SELECT p.id_portafolio, p.id_proceso, p.id_nit_entidad, p.id_nit_proveedor AS winner_id,
           o.id_nit_proveedor AS bidder_id, o.id_oferta, p.monto_total_adjudicado, o.monto_oferta,
           p.monto_precio_base,
           row_number() OVER (
               PARTITION BY p.id_portafolio
               ORDER BY o.monto_oferta, o.fecha_registro_oferta, o.id_oferta, o.id_nit_proveedor,
                        o.nombre_proveedor, p.id_proceso) = 1
           AND p.monto_total_adjudicado > o.monto_oferta
           AND (p.id_nit_proveedor = o.id_nit_proveedor) IS NOT TRUE
           AND (p.nombre_proveedor = o.nombre_proveedor) IS NOT TRUE AS costly
    FROM ({CURRENT_PROCESSES}) p JOIN ({TYPED_OFFERS}) o ON o.id_proceso_compra = p.id_portafolio
"""

COSTLY_OFFERS = _result(
    "otros indicadores",
    "ofertas Costosas",
    f"""SELECT count(*) FILTER (costly), count(*) FILTER (costly),
               sum(monto_precio_base) FILTER (costly), count(*)
        FROM ({OFFER_PAIRS})""",
)


def _build_inactive_suppliers_query(snapshot_date: str) -> str:
    cancelled_clause = f"""FROM ({TYPED_REGISTRY})
                    WHERE tipo_estado_matricula = 'CANCELADA' AND fecha_corte_datos = {snapshot_date}"""
    matches_query = f"""
        SELECT * FROM ({TYPED_PROCESSES})
        WHERE id_nit_proveedor IN (SELECT unnest([id_nit_empresa, id_empresa]) {cancelled_clause})
        QUALIFY row_number() OVER (
            PARTITION BY id_nit_proveedor
            ORDER BY fecha_actualizacion DESC, monto_precio_base DESC, id_proceso DESC) = 1
    """
    metrics_query = f"""
        SELECT count(*), count(id_proceso), sum(monto_precio_base), {_TOTAL_ROW_COUNT} FROM ({matches_query})
    """
    return _result(
        "otros indicadores",
        "contratos con proveedores inactivos",
        metrics_query,
        snapshot_date,
    )


def _build_exposed_persons_query(snapshot_date: str) -> str:
    metrics_query = f"""
        SELECT count(*), count(*), sum(monto_precio_base), {_TOTAL_ROW_COUNT}
        FROM ({CURRENT_PROCESSES}) JOIN ({TYPED_EXPOSED_PERSONS}) e ON id_nit_proveedor = id_nit_pep
        WHERE e.fecha_corte_datos = {snapshot_date}
    """
    return _result(
        "otros indicadores",
        "contratos con proveedores PEP",
        metrics_query,
        snapshot_date,
    )


INACTIVE_SUPPLIERS = _build_inactive_suppliers_query(RUN_DATE)
EXPOSED_PERSONS = _build_exposed_persons_query(RUN_DATE)

SENSITIVE_POSTS = _result(
    "otros indicadores",
    "contratos con proveedores con puestos sensibles",
    f"""SELECT count(*), count(*), sum(monto_precio_base), {_TOTAL_ROW_COUNT}
        FROM ({TYPED_PROCESSES}) JOIN ({TYPED_SENSITIVE_POSTS})
        ON id_nit_proveedor = id_nit_identificacion""",
)

DELIVERY_SHORTFALLS = _result(
    "indicadores incumplimiento",
    "contratos con incumplimiento de entregas",
    f"""SELECT count(*), count(DISTINCT id_proceso[9:16]), sum(DISTINCT monto_precio_base),
               {_TOTAL_ROW_COUNT}
        FROM ({TYPED_DELIVERIES})
        JOIN (SELECT DISTINCT id_proceso, id_nit_proveedor, monto_precio_base, nombre_contrato
              FROM ({TYPED_PROCESSES}) WHERE {VALID_SUPPLIER_FILTER})
        ON id_contrato[12:19] = nullif(id_proceso[9:16], '')
        WHERE {number("cant_recibida", "DOUBLE")} < {number("cant_recibir", "DOUBLE")}""",
)


def _build_listed_suppliers_query(
    group: str, name: str, source_query: str, match_column: str, list_name: str
) -> str:
    metrics_query = f"""
        SELECT count(DISTINCT {match_column}), count(DISTINCT id_portafolio), sum(monto_precio_base),
               {_TOTAL_ROW_COUNT}
        FROM ({source_query})
        WHERE {match_column} IN (SELECT match_value FROM ({WATCHLIST}) WHERE list_name = '{list_name}')
    """
    return _result(group, name, metrics_query)


CANCELLED_CONTRACTORS = _build_listed_suppliers_query(
    "indicadores incumplimiento",
    "contratistas con contratos cancelados",
    CURRENT_PORTFOLIOS,
    "id_nit_proveedor",
    "cancelled",
)
FINED_SUPPLIERS = _build_listed_suppliers_query(
    "indicadores por inhabilidad",
    "inhabilitados por multa",
    CURRENT_PORTFOLIOS,
    "nombre_proveedor",
    "fined",
)
UNFINISHED_WORKS = _build_listed_suppliers_query(
    "indicadores por inhabilidad",
    "inhabilitados por obras inconclusas",
    CURRENT_PORTFOLIOS,
    "nombre_proveedor",
    "works",
)
FISCAL_LIABILITY = _build_listed_suppliers_query(
    "indicadores por inhabilidad",
    "inhabilitados por responsabilidad fiscal",
    TYPED_PROCESSES,
    "nombre_proveedor",
    "fiscal",
)


def _build_distinct_matches_query(name: str, source_query: str, list_name: str) -> str:
    metrics_query = f"""
        SELECT count(*), count(*), sum(monto_precio_base), {_TOTAL_ROW_COUNT} FROM ({source_query})
        JOIN ({WATCHLIST}) ON id_nit_proveedor = match_value AND list_name = '{list_name}'
    """
    return _result("otros indicadores", name, metrics_query)


PERSONS_COUNTED_ONCE = " UNION ALL ".join(
    [
        _build_distinct_matches_query(
            "contratos con proveedores PEP", CURRENT_PROCESSES, "exposed"
        ),
        _build_distinct_matches_query(
            "contratos con proveedores con puestos sensibles", TYPED_PROCESSES, "post"
        ),
    ]
)

ALL_INDICATORS = " UNION ALL ".join(
    [
        CONCENTRATION,
        COSTLY_OFFERS,
        INACTIVE_SUPPLIERS,
        EXPOSED_PERSONS,
        SENSITIVE_POSTS,
        CANCELLED_CONTRACTORS,
        DELIVERY_SHORTFALLS,
        FINED_SUPPLIERS,
        UNFINISHED_WORKS,
        FISCAL_LIABILITY,
    ]
)

INDICATOR_HISTORY = f"""
    SELECT result.* FROM (SELECT DISTINCT fecha_corte_datos AS day FROM company_registry) loads,
         LATERAL ({_build_inactive_suppliers_query("loads.day")}) result
    UNION ALL
    SELECT result.* FROM (SELECT DISTINCT fecha_corte_datos AS day FROM exposed_persons) loads,
         LATERAL ({_build_exposed_persons_query("loads.day")}) result
"""
