"""Temporary views over the serving tables, and the dashboard's summary queries."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.serving.publishing import open_indicator_table
from tenderlens.serving.schemas import INDICATOR_TABLE, TableSchema
from tenderlens.streaming.alerts import open_alert_table
from tenderlens.streaming.contracts import WINDOW_DAY

INDICATOR_VIEW = "batch_indicators"
ALERT_VIEW = "contract_alerts"


def register_indicator_view(
    spark: SparkSession, serving_path: str, table_schema: TableSchema = INDICATOR_TABLE
) -> None:
    """Register the ``batch_indicators`` temp view, which always shows the last published run."""
    table = open_indicator_table(spark, serving_path, table_schema)
    view_query = (
        f"{table.live_sql()} SELECT {', '.join(table.schema.names)} FROM stored"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {INDICATOR_VIEW} AS {view_query}")


def register_alert_view(spark: SparkSession, serving_path: str) -> None:
    """Register the ``contract_alerts`` temp view, which always shows all committed batches.

    The stream may run in another application, be restarted, or not have started yet.
    """
    view_query = open_alert_table(spark, serving_path).live_sql()
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {ALERT_VIEW} AS {view_query}")


def summarize_indicator_groups(indicators_df: DataFrame) -> DataFrame:
    """Register a DataFrame as the indicator view and return its group and grand totals."""
    indicators_df.createOrReplaceTempView(INDICATOR_VIEW)
    return query_group_totals(indicators_df.sparkSession)


def query_group_totals(spark: SparkSession) -> DataFrame:
    """Aggregate the indicator view by group, with a grand total."""
    return spark.sql(f"""
        SELECT if(grouping(nombre_grupo_indicador) = 1, 'total', nombre_grupo_indicador)
                   AS nombre_grupo_indicador,
               count(*) AS indicators,
               count_if(cantidad_irregularidades > 0) AS indicators_with_hits,
               sum(cantidad_irregularidades) AS cantidad_irregularidades,
               sum(cantidad_contratos_irregularidades) AS cantidad_contratos_irregularidades,
               try_cast(sum(monto_total_irregularidades) AS DECIMAL(30, 3))
                   AS monto_total_irregularidades
        FROM {INDICATOR_VIEW}
        GROUP BY ROLLUP (nombre_grupo_indicador)
    """)


def query_daily_alerts(spark: SparkSession) -> DataFrame:
    """Aggregate the alert view by UTC day and indicator."""
    return spark.sql(f"""
        SELECT {WINDOW_DAY} AS alert_date, nombre_indicador, nombre_grupo_indicador,
               count(*) AS screened,
               count_if(alerted) AS alerts,
               count(DISTINCT if(alerted, id_no_contrato, NULL)) AS alerted_contracts,
               try_cast(sum(if(alerted, monto_contrato, NULL)) AS DECIMAL(30, 3)) AS alerted_amount
        FROM (SELECT *, tipo_alerta_irregularidad = 'Si' AS alerted FROM {ALERT_VIEW})
        GROUP BY ALL
    """)


def query_alert_totals(spark: SparkSession) -> DataFrame:
    """Aggregate the alert view by indicator, with the time of the latest screened event."""
    return spark.sql(f"""
        SELECT nombre_indicador,
               count(*) AS screened,
               count_if(alerted) AS alerts,
               try_cast(sum(if(alerted, monto_contrato, NULL)) AS DECIMAL(30, 3)) AS alerted_amount,
               max(fecha_ejecucion) AS last_event_time
        FROM (SELECT *, tipo_alerta_irregularidad = 'Si' AS alerted FROM {ALERT_VIEW})
        GROUP BY nombre_indicador
    """)
