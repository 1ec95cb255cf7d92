"""The seven ID and name watchlists that suppliers are screened against."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning import datasets
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.identifiers import NOT_DEFINED
from tenderlens.functions.text import normalize_name
from tenderlens.operators.combine import union_all

# A supplier's ID may be in either of these columns of the business registry.
REGISTRY_IDS = ("id_nit_empresa", "id_empresa")


def is_cancelled_registration() -> Column:
    return F.col("tipo_estado_matricula") == "CANCELADA"


def explode_distinct_values(*columns: Column | str) -> Column:
    """Explode the columns into one row per distinct non-null value, for use as a join key."""
    return F.explode(
        F.array_except(F.array(*columns), F.array(F.lit(None).cast("string")))
    )


@dataclass(frozen=True)
class Watchlist:
    """A watchlist's source dataset, value columns and row filter; ``kind`` is "id" or "name"."""

    name: str
    kind: str
    dataset: Dataset
    value_columns: tuple[str, ...]
    condition: Callable[[], Column] | None = None
    condition_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.value_columns + self.condition_columns

    def entries(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Count the watchlist rows per ``group_cols`` and non-null ``match_value``."""
        values = [
            normalize_name(c) if self.kind == "name" else F.col(c)
            for c in self.value_columns
        ]
        match_value = explode_distinct_values(*values) if len(values) > 1 else values[0]
        filtered_df = df.filter(self.condition()) if self.condition else df
        return (
            filtered_df.select(*group_cols, match_value.alias("match_value"))
            .filter(F.col("match_value").isNotNull())
            .groupBy(*group_cols, "match_value")
            .agg(F.count("*").alias("entries"))
        )


INACTIVE = Watchlist(
    "inactive",
    "id",
    datasets.REGISTRY,
    REGISTRY_IDS,
    condition=is_cancelled_registration,
    condition_columns=("tipo_estado_matricula",),
)
EXPOSED = Watchlist("exposed", "id", datasets.EXPOSED_PERSONS, ("id_nit_pep",))
POST = Watchlist("post", "id", datasets.SENSITIVE_POSTS, ("id_nit_identificacion",))
CANCELLED = Watchlist(
    "cancelled",
    "id",
    datasets.CANCELLED_CONTRACTS,
    ("id_nit_rep_legal",),
    condition=lambda: F.col("id_nit_rep_legal") != NOT_DEFINED,
)
FINED = Watchlist(
    "fined", "name", datasets.SANCTIONS, ("nombre_contratista_sancionado",)
)
WORKS = Watchlist("works", "name", datasets.UNFINISHED_WORKS, ("nombre_rol_1",))
FISCAL = Watchlist(
    "fiscal", "name", datasets.FISCAL_LIABILITIES, ("nombre_responsable_fiscal",)
)

ID_LISTS = (INACTIVE, EXPOSED, POST, CANCELLED)
NAME_LISTS = (FINED, WORKS, FISCAL)
WATCHLISTS = ID_LISTS + NAME_LISTS


def union_watchlists(
    inputs: Mapping[Dataset, DataFrame], watchlists: Iterable[Watchlist] = WATCHLISTS
) -> DataFrame:
    """Union the watchlists into a DataFrame with one row per ``list_name`` and ``match_value``."""
    return union_all(
        watchlist.entries(inputs[watchlist.dataset]).select(
            F.lit(watchlist.name).alias("list_name"),
            "match_value",
            F.lit(watchlist.kind).alias("match_kind"),
            "entries",
        )
        for watchlist in watchlists
    )
