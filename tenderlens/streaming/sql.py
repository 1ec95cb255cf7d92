"""DuckDB reference queries that compute each streaming job's final output from the recorded stream."""

from tenderlens.cleaning.sql import (
    TYPED_EXPOSED_PERSONS,
    TYPED_PROCESSES,
    parse_iso_date,
    number,
)
from tenderlens.indicators.sql import AWARD_GROUPS, VALID_SUPPLIER_FILTER, watchlist

_PARSED_MESSAGES = f"""
    SELECT *, {parse_iso_date("(body ->> 'event_date')")} AS event_date
    FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                         THEN payload END AS body
          FROM contract_messages)
"""

DELIVERED_MESSAGES = f"""
    SELECT sequence_no, event_date, payload FROM ({_PARSED_MESSAGES}) WHERE event_date IS NOT NULL
"""

DEAD_LETTERS = f"""
    SELECT sequence_no, shard_key, if(body IS NULL, 'malformed', 'bad_event_date') AS reason,
           payload
    FROM ({_PARSED_MESSAGES}) WHERE event_date IS NULL
"""

INGESTED_CONTRACTS = f"""
    SELECT sequence_no, event_date, body ->> 'event_time' AS event_time,
           body ->> 'id_no_contrato' AS id_no_contrato, body ->> 'id_nit_entidad' AS id_nit_entidad,
           body ->> 'id_nit_proveedor' AS id_nit_proveedor,
           body ->> 'id_nit_empresa' AS id_nit_empresa, body ->> 'id_portafolio' AS id_portafolio,
           body ->> 'nombre_proveedor' AS nombre_proveedor,
           body ->> 'nombre_responsable_fiscal' AS nombre_responsable_fiscal,
           {number("(body ->> 'monto_contrato')")} AS monto_contrato
    FROM ({_PARSED_MESSAGES}) WHERE event_date IS NOT NULL
"""

INGESTED_ACROSS_RESTARTS = f"""
    SELECT sequence_no, event_date, id_no_contrato, monto_contrato,
           if(arrived_at < TIMESTAMP '2024-04-03', 1, 2) AS run_no
    FROM ({INGESTED_CONTRACTS}) JOIN contract_messages USING (sequence_no)
"""

CONTRACTS_OF_ONE_DAY = (
    f"SELECT * FROM ({INGESTED_CONTRACTS}) WHERE event_date = DATE '2024-04-03'"
)

_EVENTS = "SELECT * FROM contract_events"
_LATEST_WATCHLISTS = watchlist(
    "(SELECT max(fecha_corte_datos) FROM company_registry)",
    "(SELECT max(fecha_corte_datos) FROM exposed_persons)",
)


def _first_events_sql(events: str) -> str:
    return f"""SELECT * FROM ({events}) WHERE id_no_contrato IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id_no_contrato ORDER BY sequence_no) = 1"""


def _windowed_events_sql(events: str) -> str:
    return f"""
        SELECT *, time_bucket(INTERVAL 5 MINUTE, event_at) AS window_start,
               window_start + INTERVAL 5 MINUTE AS window_end
        FROM (SELECT *, try_strptime(event_date || ' ' || event_time, '%Y-%m-%d %H%M%S') AS event_at
              FROM ({events}) WHERE regexp_full_match(event_time, '[0-9]{{6}}'))
        WHERE event_at IS NOT NULL
    """


def _listed(value: str, list_name: str) -> str:
    return f"{value} IN (SELECT match_value FROM ({_LATEST_WATCHLISTS}) WHERE list_name = '{list_name}')"


FIRST_EVENTS = f"""
    SELECT sequence_no, event_date, event_time, id_no_contrato, id_nit_entidad, id_nit_proveedor,
           id_nit_empresa, id_portafolio, nombre_proveedor, nombre_responsable_fiscal,
           monto_contrato
    FROM ({_first_events_sql(_EVENTS)})
"""

_RECONCILIATION_KEYS = """nullif(ltrim(regexp_extract(id_portafolio, '[0-9]*$'), '0'), '') AS purchase,
           nullif(nullif(id_nit_entidad, 'No Definido'), 'No Adjudicado') AS buyer,
           nullif(nullif(id_nit_proveedor, 'No Definido'), 'No Adjudicado') AS supplier"""

RECONCILED_CONTRACTS = f"""
    SELECT id_no_contrato,
           CASE WHEN count(p.purchase) = 0 THEN 'unknown_purchase'
                WHEN bool_or(p.buyer = e.buyer) IS NOT TRUE THEN 'other_buyer'
                WHEN bool_or(p.buyer = e.buyer AND p.supplier = e.supplier) THEN 'confirmed'
                ELSE 'no_award' END AS verdict,
           monto_contrato,
           max(monto_total_adjudicado) FILTER (p.buyer = e.buyer AND p.supplier = e.supplier)
               AS awarded_amount,
           monto_contrato > awarded_amount AS exceeds_award
    FROM (SELECT id_no_contrato, monto_contrato, {_RECONCILIATION_KEYS} FROM ({FIRST_EVENTS})) e
    LEFT JOIN (SELECT monto_total_adjudicado, {_RECONCILIATION_KEYS} FROM ({TYPED_PROCESSES})) p
    ON p.purchase = e.purchase
    GROUP BY id_no_contrato, monto_contrato
"""

BUYER_WINDOW_TOTALS = f"""
    SELECT id_nit_entidad, window_start, window_end, count(*) AS event_count,
           count(*) FILTER ({_listed("id_nit_proveedor", "exposed")}) AS exposed_count,
           sum(monto_contrato)::DECIMAL(30, 3) AS monto_contrato, max(event_at) AS last_event_time
    FROM ({_windowed_events_sql(_EVENTS)}) GROUP BY id_nit_entidad, window_start, window_end
"""

FINAL_WINDOW_TOTALS = f"""
    WITH timed AS (SELECT *, arrived_at::DATE AS batch FROM ({_windowed_events_sql(_EVENTS)})),
    watermarks AS (
        SELECT batch, max(max(event_at)) OVER (
                   ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 MINUTE AS watermark
        FROM timed GROUP BY batch)
    SELECT window_start, window_end, count(*) AS event_count,
           sum(monto_contrato)::DECIMAL(30, 3) AS monto_contrato
    FROM timed JOIN watermarks USING (batch)
    WHERE (window_end <= watermark) IS NOT TRUE
      AND window_end <= (SELECT max(event_at) - INTERVAL 5 MINUTE FROM timed)
    GROUP BY window_start, window_end
"""

SCREENED_ON_ARRIVAL = f"""
    SELECT sequence_no, id_no_contrato, loads.fecha_corte_datos,
           if(EXISTS (SELECT 1 FROM ({TYPED_EXPOSED_PERSONS}) listed
                      WHERE listed.fecha_corte_datos = loads.fecha_corte_datos
                        AND id_nit_pep = id_nit_proveedor), 'Si', 'No') AS tipo_alerta_irregularidad
    FROM contract_events
    ASOF LEFT JOIN (SELECT DISTINCT fecha_corte_datos FROM exposed_persons) loads
    ON arrived_at::DATE >= loads.fecha_corte_datos
"""

RUNNING_CONCENTRATION = f"""
    SELECT id_no_contrato, sequence_no, id_nit_entidad, id_nit_proveedor,
           coalesce(awards, 0) + row_number() OVER (
               PARTITION BY id_nit_entidad, id_nit_proveedor, publication_year ORDER BY sequence_no)
               AS awards_so_far,
           if(awards_so_far >= 3, 'Si', 'No') AS tipo_alerta_irregularidad
    FROM (SELECT *, year(event_date) AS publication_year
          FROM ({_first_events_sql(f"{_EVENTS} WHERE event_date IS NOT NULL")})
          WHERE id_nit_entidad IS NOT NULL AND {VALID_SUPPLIER_FILTER})
    LEFT JOIN ({AWARD_GROUPS}) USING (id_nit_entidad, id_nit_proveedor, publication_year)
"""


def _build_alert_query(group: str, name: str, events: str, condition: str) -> str:
    return f"""
        SELECT id_no_contrato, '{group}' AS nombre_grupo_indicador, '{name}' AS nombre_indicador,
               if(bool_or(hit), 'Si', 'No') AS tipo_alerta_irregularidad,
               sum(monto_contrato)::DECIMAL(30, 3) AS monto_contrato, window_start, window_end,
               max(event_at) AS fecha_ejecucion
        FROM (SELECT *, {condition} AS hit FROM ({events}) e WHERE id_no_contrato IS NOT NULL)
        GROUP BY id_no_contrato, window_start, window_end
    """


def _build_indicator_queries(events: str) -> list[str]:
    all_events = _windowed_events_sql(events)
    first_events = _first_events_sql(_windowed_events_sql(events))
    has_repeat_awards = f"""(SELECT sum(awards) FROM ({AWARD_GROUPS}) h
                    WHERE h.id_nit_entidad = e.id_nit_entidad
                      AND h.id_nit_proveedor = e.id_nit_proveedor) >= 2"""
    supplier_name = "upper(trim(nombre_proveedor, ' '))"
    other_group = "otros indicadores"
    debarment_group = "indicadores por inhabilidad"
    return [
        _build_alert_query(
            other_group,
            "abuso de la contratación",
            f"SELECT * FROM ({first_events}) WHERE {VALID_SUPPLIER_FILTER}",
            has_repeat_awards,
        ),
        _build_alert_query(
            other_group,
            "contratos con proveedores inactivos",
            first_events,
            _listed("id_nit_empresa", "inactive"),
        ),
        _build_alert_query(
            other_group,
            "contratos con proveedores PEP",
            first_events,
            _listed("id_nit_proveedor", "exposed"),
        ),
        _build_alert_query(
            other_group,
            "contratos con proveedores con puestos sensibles",
            all_events,
            _listed("id_nit_proveedor", "post"),
        ),
        _build_alert_query(
            "indicadores incumplimiento",
            "contratistas con contratos cancelados",
            all_events,
            _listed("id_nit_proveedor", "cancelled"),
        ),
        _build_alert_query(
            debarment_group,
            "inhabilitados por multa",
            all_events,
            _listed(supplier_name, "fined"),
        ),
        _build_alert_query(
            debarment_group,
            "inhabilitados por obras inconclusas",
            all_events,
            _listed(supplier_name, "works"),
        ),
        _build_alert_query(
            debarment_group,
            "inhabilitados por responsabilidad fiscal",
            all_events,
            _listed("upper(trim(nombre_responsable_fiscal, ' '))", "fiscal"),
        ),
    ]


(
    CONCENTRATION_ALERTS,
    INACTIVE_SUPPLIER_ALERTS,
    EXPOSED_PERSON_ALERTS,
    SENSITIVE_POST_ALERTS,
    CANCELLED_CONTRACTOR_ALERTS,
    FINED_SUPPLIER_ALERTS,
    UNFINISHED_WORK_ALERTS,
    FISCAL_LIABILITY_ALERTS,
) = _build_indicator_queries(_EVENTS)


def build_all_alerts_query(events: str) -> str:
    return " UNION ALL ".join(_build_indicator_queries(events))


ALL_ALERTS = build_all_alerts_query(_EVENTS)
SINGLE_DAY_ALERTS = build_all_alerts_query(
    f"{_EVENTS} WHERE event_date = DATE '2024-03-31'"
)
ALERTS_FROM_MESSAGES = f"""
    WITH ingested AS MATERIALIZED ({INGESTED_CONTRACTS}) {build_all_alerts_query("SELECT * FROM ingested")}
"""
