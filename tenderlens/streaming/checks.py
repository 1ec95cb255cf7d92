"""The eight checks applied to each streamed contract, and their lookup tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.identifiers import is_valid_supplier_id
from tenderlens.functions.text import normalize_name
from tenderlens.indicators import awards, labels, watchlists
from tenderlens.indicators.labels import Label
from tenderlens.operators.combine import salt_table, salted_lookup, union_all
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.snapshots import Snapshots

MAX_BROADCAST_BYTES = 64 * 2**20
ENTRY_OVERHEAD_BYTES = 64
SALTS = 16


def _buyer_supplier_key() -> Column:
    """Build a composite join key from the buyer and supplier IDs, or null if either is null.

    The length prefix prevents collisions between different pairs.
    """
    buyer_id = F.col("id_nit_entidad")
    return F.concat(
        F.length(buyer_id).cast("string"), F.lit(":"), buyer_id, "id_nit_proveedor"
    )


# Event-side join key expressions. Checks with the same key (``Check.probe``) share one join.
LOOKUP_KEYS: dict[str, Callable[[], Column]] = {
    "pair": _buyer_supplier_key,
    "company": lambda: F.col("id_nit_empresa"),
    "supplier": lambda: F.col("id_nit_proveedor"),
    "supplier_name": lambda: normalize_name("nombre_proveedor"),
    "responsible_name": lambda: normalize_name("nombre_responsable_fiscal"),
}


@dataclass(frozen=True)
class Check:
    """A rule that alerts when an event's lookup key (``probe``) is in a snapshot's ``values``.

    A check evaluates either a contract's first event or each five-minute window of its events.
    ``needs_supplier`` excludes contracts whose first event has no valid supplier ID.
    """

    label: Label
    probe: str
    dataset: Dataset
    columns: tuple[str, ...]
    values: Callable[[DataFrame], DataFrame]
    first_event_only: bool = False
    needs_supplier: bool = False


def _find_repeated_pairs(processes: DataFrame) -> DataFrame:
    """Find buyer-supplier pairs that would meet the concentration threshold with one more award."""
    history = awards.get_latest_records(processes, "id_nit_entidad").filter(
        is_valid_supplier_id()
    )
    pair_counts = history.groupBy(_buyer_supplier_key().alias("match_value")).count()
    return pair_counts.filter(
        F.col("count") + 1 >= awards.CONCENTRATION_THRESHOLD
    ).dropna()


def _build_watchlist_check(
    label: Label,
    lookup_key: str,
    watchlist: watchlists.Watchlist,
    first_event_only: bool = False,
) -> Check:
    dataset = watchlist.dataset
    columns = watchlist.columns
    return Check(
        label, lookup_key, dataset, columns, watchlist.entries, first_event_only
    )


CHECKS = {
    check.label.key: check
    for check in (
        Check(
            labels.CONCENTRATION,
            "pair",
            PROCESSES,
            ("id_proceso", *awards.get_recency_columns("id_nit_entidad")),
            _find_repeated_pairs,
            first_event_only=True,
            needs_supplier=True,
        ),
        _build_watchlist_check(
            labels.INACTIVE_SUPPLIERS,
            "company",
            watchlists.INACTIVE,
            first_event_only=True,
        ),
        _build_watchlist_check(
            labels.EXPOSED_PERSONS,
            "supplier",
            watchlists.EXPOSED,
            first_event_only=True,
        ),
        _build_watchlist_check(labels.SENSITIVE_POSTS, "supplier", watchlists.POST),
        _build_watchlist_check(
            labels.CANCELLED_CONTRACTORS, "supplier", watchlists.CANCELLED
        ),
        _build_watchlist_check(
            labels.FINED_SUPPLIERS, "supplier_name", watchlists.FINED
        ),
        _build_watchlist_check(
            labels.UNFINISHED_WORKS, "supplier_name", watchlists.WORKS
        ),
        _build_watchlist_check(
            labels.FISCAL_LIABILITY, "responsible_name", watchlists.FISCAL
        ),
    )
}


class Screen:
    """Screens events against lookup tables built from each check's latest snapshot.

    The tables are aggregated and materialized once, so each micro-batch only has to join them.
    A table is broadcast if its estimated size is within ``max_broadcast_bytes``. Larger tables are
    salted to mitigate skew from a dominant supplier, and cached with their join partitioning
    until ``close`` is called.
    """

    def __init__(
        self,
        snapshots: Snapshots,
        checks: Iterable[Check],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        spark = snapshots.spark
        self.checks = tuple(checks)
        self._files = HadoopFileSystem(spark)
        self._own_folder = scratch_folder(spark, "screen")
        lookup_keys = list(dict.fromkeys(check.probe for check in self.checks))
        entries = union_all(self._listed(check, snapshots) for check in self.checks)
        if len(lookup_keys) < len(self.checks):
            entries = entries.groupBy("probe", "match_value").agg(
                F.bit_or("bits").alias("bits")
            )
        entries.write.parquet(self._own_folder, partitionBy="probe")
        lookup_df = spark.read.schema(entries.schema).parquet(self._own_folder)

        estimated_bytes = F.sum(F.octet_length("match_value") + ENTRY_OVERHEAD_BYTES)
        bytes_by_key = dict(lookup_df.groupBy("probe").agg(estimated_bytes).collect())
        self._large = {
            key for key in bytes_by_key if bytes_by_key[key] > max_broadcast_bytes
        }
        self._lists = {
            key: lookup_df.filter(F.col("probe") == key).drop("probe")
            for key in lookup_keys
        }
        for key in self._large:
            self._lists[key] = salt_table(
                self._lists[key], "match_value", SALTS
            ).persist()
            self._lists[key].count()

    def apply(self, events: DataFrame) -> DataFrame:
        """Add ``hits``, a bitmask of matching checks, to a streaming or batch DataFrame."""
        screened_df = events.withColumn("hits", F.lit(0))
        for key, lookup_df in self._lists.items():
            keyed_df = screened_df.withColumn("match_value", LOOKUP_KEYS[key]())
            if key in self._large:
                joined_df = salted_lookup(
                    keyed_df, lookup_df, "match_value", SALTS, F.col("sequence_no")
                )
            else:
                joined_df = keyed_df.join(F.broadcast(lookup_df), "match_value", "left")
            hits = F.col("hits").bitwiseOR(F.coalesce("bits", F.lit(0)))
            screened_df = joined_df.select(*events.columns, hits.alias("hits"))
        return screened_df

    def close(self) -> None:
        for key in self._large:
            self._lists[key].unpersist()
        self._files.discard(self._own_folder)

    def matched(self, check: Check) -> Column:
        return F.col("hits").bitwiseAND(self._bit(check)) != 0

    def _listed(self, check: Check, snapshots: Snapshots) -> DataFrame:
        entries = check.values(snapshots.latest(check.dataset).select(*check.columns))
        return entries.select(
            "match_value",
            F.lit(self._bit(check)).alias("bits"),
            F.lit(check.probe).alias("probe"),
        )

    def _bit(self, check: Check) -> int:
        return 1 << self.checks.index(check)
