"""Definitions of the ten batch indicators, with their inputs and measures."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import DELIVERIES, OFFERS, PROCESSES
from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN, Dataset
from tenderlens.indicators import labels, measures, watchlists
from tenderlens.indicators.awards import BID_ORDER, RECENCY_ORDER, get_recency_columns
from tenderlens.indicators.labels import Label
from tenderlens.operators.dedupe import keep_max_by

RUN_DATE_COLUMN = "fecha_ejecucion"


@dataclass(frozen=True, eq=False)
class Indicator:
    """A batch indicator definition.

    ``inputs`` maps each dataset to the columns read from it, in ``measure``'s argument order.
    If ``one_row_per`` is set, processes are first deduplicated to the latest record per that key.
    """

    label: Label
    measure: Callable[..., DataFrame]
    inputs: Mapping[Dataset, tuple[str, ...]]
    one_row_per: str | None = None

    def with_distinct_list(self) -> "Indicator":
        """Return a version of this indicator that ignores duplicate watchlist entries."""
        if not isinstance(self.measure, measures.WatchlistMatch):
            return self
        return replace(self, measure=replace(self.measure, distinct_list=True))

    def evaluate(
        self,
        input_dfs: Mapping[Dataset, DataFrame],
        run_date: date,
        latest_processes: DataFrame | None = None,
        process_count: int | None = None,
    ) -> DataFrame:
        """Compute the indicator's result row.

        Pass ``latest_processes`` to reuse already deduplicated processes, and ``process_count``
        to reuse a precomputed count of all process rows.
        """
        metrics = self.measure(*self._arguments(input_dfs, latest_processes))
        dated_metrics = metrics.withColumn(RUN_DATE_COLUMN, F.lit(run_date))
        return self._result(dated_metrics, input_dfs[PROCESSES], process_count)

    def evaluate_history(
        self, input_dfs: Mapping[Dataset, DataFrame], snapshot_dates: list[date]
    ) -> DataFrame:
        """Compute one result row per watchlist snapshot date, in a single pass over processes."""
        processes, _ = self._arguments(input_dfs)
        metrics = self.measure(
            processes, input_dfs[self.measure.watchlist.dataset], SNAPSHOT_DATE_COLUMN
        )
        date_array = F.array(*map(F.lit, snapshot_dates)).cast("array<date>")
        date_spine = metrics.sparkSession.range(1).select(
            F.explode(date_array).alias(SNAPSHOT_DATE_COLUMN)
        )
        filled_metrics = date_spine.join(metrics, SNAPSHOT_DATE_COLUMN, "left").fillna(
            0, ["hits", "contracts"]
        )
        return self._result(
            filled_metrics.withColumnRenamed(SNAPSHOT_DATE_COLUMN, RUN_DATE_COLUMN),
            input_dfs[PROCESSES],
        )

    def _arguments(
        self,
        input_dfs: Mapping[Dataset, DataFrame],
        latest_processes: DataFrame | None = None,
    ) -> list[DataFrame]:
        prepared_dfs = dict(input_dfs)
        if latest_processes is not None:
            prepared_dfs[PROCESSES] = latest_processes
        elif self.one_row_per:
            order_columns = [
                column for column in RECENCY_ORDER if column in self.inputs[PROCESSES]
            ]
            prepared_dfs[PROCESSES] = keep_max_by(
                input_dfs[PROCESSES], [self.one_row_per], order_columns
            )
        return [
            prepared_dfs[dataset].select(*columns)
            for dataset, columns in self.inputs.items()
        ]

    def _result(
        self, metrics: DataFrame, processes: DataFrame, process_count: int | None = None
    ) -> DataFrame:
        """Map metrics to the result schema, defaulting ``total`` to the process row count."""
        if "total" not in metrics.columns:
            total = (
                processes.agg(F.count("*")).scalar()
                if process_count is None
                else F.lit(process_count)
            )
            metrics = metrics.withColumn("total", total.cast("long"))
        return metrics.select(
            F.lit(self.label.group).alias("nombre_grupo_indicador"),
            F.lit(self.label.name).alias("nombre_indicador"),
            F.col("hits").alias("cantidad_irregularidades"),
            F.col("contracts").alias("cantidad_contratos_irregularidades"),
            F.col("amount").alias("monto_total_irregularidades"),
            F.col("total").alias("cantidad_contratos_totales"),
            RUN_DATE_COLUMN,
        )


def build_watchlist_indicator(
    label: Label,
    measure: measures.WatchlistMatch,
    process_columns: tuple[str, ...],
    one_row_per: str | None = None,
) -> Indicator:
    columns = (one_row_per, *process_columns) if one_row_per else process_columns
    inputs = {PROCESSES: columns, measure.watchlist.dataset: measure.watchlist.columns}
    return Indicator(label, measure, inputs, one_row_per)


INDICATORS = {
    indicator.label.key: indicator
    for indicator in (
        Indicator(
            labels.CONCENTRATION,
            measures.concentration,
            {PROCESSES: ("id_proceso", *get_recency_columns("fecha_publicacion"))},
            one_row_per="id_proceso",
        ),
        Indicator(
            labels.COSTLY_OFFERS,
            measures.costly_offers,
            {
                PROCESSES: ("id_proceso", *RECENCY_ORDER),
                OFFERS: ("id_proceso_compra", *BID_ORDER),
            },
            one_row_per="id_proceso",
        ),
        build_watchlist_indicator(
            labels.INACTIVE_SUPPLIERS,
            measures.match_latest_award_per_supplier(watchlists.INACTIVE),
            ("id_proceso", *get_recency_columns("id_nit_proveedor")),
        ),
        build_watchlist_indicator(
            labels.EXPOSED_PERSONS,
            measures.match_award_entry_pairs(watchlists.EXPOSED),
            get_recency_columns("id_nit_proveedor"),
            one_row_per="id_proceso",
        ),
        build_watchlist_indicator(
            labels.SENSITIVE_POSTS,
            measures.match_award_entry_pairs(watchlists.POST),
            ("id_nit_proveedor", measures.PRICE_COLUMN),
        ),
        build_watchlist_indicator(
            labels.CANCELLED_CONTRACTORS,
            measures.match_distinct_suppliers(watchlists.CANCELLED),
            get_recency_columns("id_nit_proveedor"),
            one_row_per="id_portafolio",
        ),
        Indicator(
            labels.DELIVERY_SHORTFALLS,
            measures.delivery_shortfalls,
            {
                PROCESSES: (
                    "id_proceso",
                    "id_nit_proveedor",
                    measures.PRICE_COLUMN,
                    "nombre_contrato",
                ),
                DELIVERIES: ("id_contrato", "cant_recibir", "cant_recibida"),
            },
        ),
        build_watchlist_indicator(
            labels.FINED_SUPPLIERS,
            measures.match_distinct_suppliers(watchlists.FINED),
            get_recency_columns("nombre_proveedor"),
            one_row_per="id_portafolio",
        ),
        build_watchlist_indicator(
            labels.UNFINISHED_WORKS,
            measures.match_distinct_suppliers(watchlists.WORKS),
            get_recency_columns("nombre_proveedor"),
            one_row_per="id_portafolio",
        ),
        build_watchlist_indicator(
            labels.FISCAL_LIABILITY,
            measures.match_distinct_suppliers(watchlists.FISCAL),
            ("id_portafolio", "nombre_proveedor", "monto_precio_base"),
        ),
    )
}
