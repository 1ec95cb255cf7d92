"""DuckDB SQL for the serving tables and dashboard summaries."""

from tenderlens.indicators.sql import ALL_INDICATORS, INDICATOR_HISTORY
from tenderlens.streaming.sql import ALL_ALERTS, build_all_alerts_query


def cast_to_serving_schema(results_query: str) -> str:
    return f"""
        SELECT * REPLACE (
            cantidad_irregularidades::INTEGER AS cantidad_irregularidades,
            cantidad_contratos_irregularidades::INTEGER AS cantidad_contratos_irregularidades,
            cantidad_contratos_totales::INTEGER AS cantidad_contratos_totales)
        FROM ({results_query})
    """


PUBLISHED_RESULTS = f"{cast_to_serving_schema(INDICATOR_HISTORY)} WHERE fecha_ejecucion = DATE '2024-03-24'"

INDICATOR_GROUPS = f"""
    SELECT coalesce(nombre_grupo_indicador, 'total') AS nombre_grupo_indicador,
           count(*) AS indicators,
           count(*) FILTER (r.cantidad_irregularidades > 0) AS indicators_with_hits,
           sum(r.cantidad_irregularidades)::BIGINT AS cantidad_irregularidades,
           sum(cantidad_contratos_irregularidades)::BIGINT AS cantidad_contratos_irregularidades,
           try_cast(sum(monto_total_irregularidades) AS DECIMAL(30, 3))
               AS monto_total_irregularidades
    FROM ({ALL_INDICATORS}) r GROUP BY ROLLUP (r.nombre_grupo_indicador)
"""

DAILY_ALERTS = f"""
    SELECT window_start::DATE AS alert_date, nombre_indicador, nombre_grupo_indicador,
           count(*) AS screened, count(*) FILTER (alerted) AS alerts,
           count(DISTINCT id_no_contrato) FILTER (alerted) AS alerted_contracts,
           (sum(monto_contrato) FILTER (alerted))::DECIMAL(30, 3) AS alerted_amount
    FROM (SELECT *, tipo_alerta_irregularidad = 'Si' AS alerted FROM ({ALL_ALERTS}))
    GROUP BY ALL
"""

# For each arrival date, copy the events received so far and prefix their contract IDs with it.
ALERTS_AFTER_EACH_DAY = f"""
    WITH copies AS MATERIALIZED (
        SELECT e.* REPLACE (day || id_no_contrato AS id_no_contrato) FROM contract_events e
        JOIN (SELECT DISTINCT arrived_at::DATE AS day FROM contract_events)
        ON arrived_at::DATE <= day)
    SELECT id_no_contrato[:10]::DATE AS round_date, nombre_indicador, count(*) AS screened,
           count(*) FILTER (alerted) AS alerts,
           (sum(monto_contrato) FILTER (alerted))::DECIMAL(30, 3) AS alerted_amount,
           max(fecha_ejecucion) AS last_event_time
    FROM (SELECT *, tipo_alerta_irregularidad = 'Si' AS alerted
          FROM ({build_all_alerts_query("SELECT * FROM copies")}))
    GROUP BY ALL
"""
