"""Running award concentration: add streamed contracts to historical buyer-supplier counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.functions.identifiers import is_valid_supplier_id
from tenderlens.indicators import awards
from tenderlens.indicators.awards import AWARD_GROUP_KEYS
from tenderlens.operators.combine import lookup
from tenderlens.operators.ranking import add_group_row_number
from tenderlens.sources.scratch import materialize
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming.contracts import (
    ALERT,
    CONTRACT,
    read_contracts,
    to_alert_flag,
)
from tenderlens.streaming.dedupe import keep_first_events
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    for_each_materialized_batch,
)
from tenderlens.streaming.sinks import UpsertTable

HISTORY_COLUMNS = ("id_proceso", *awards.get_recency_columns("fecha_publicacion"))

RUNNING_SCHEMA = (
    StructType()
    .add(CONTRACT, StringType())
    .add("sequence_no", LongType())
    .add("id_nit_entidad", StringType())
    .add("id_nit_proveedor", StringType())
    .add("awards_so_far", LongType())
    .add(ALERT, StringType())
)
_STORED_SCHEMA = StructType([*RUNNING_SCHEMA]).add("publication_year", IntegerType())
# Partition history and contracts by year and buyer-supplier hash so each batch can prune its reads.
_PARTITION_SQL = "concat(publication_year, 'p', pmod(xxhash64(id_nit_entidad, id_nit_proveedor), 16))"


def read_running_alerts(spark: SparkSession, output: str) -> DataFrame:
    return _open_table(spark, output).read().select(RUNNING_SCHEMA.names)


def start_running_concentration(
    spark: SparkSession,
    contracts: str,
    sources: Sources,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Assign each contract a running award count per buyer, supplier and year.

    The count starts from the latest process snapshot. Files may arrive out of order: an event
    older than stored ones is inserted in sequence, and later events are renumbered. The counts
    are stored in a table rather than in streaming state per buyer-supplier pair, so a burst of
    contracts for one pair is still numbered in parallel.
    """
    processes_df = Snapshots(spark, sources).latest(PROCESSES)
    awarded_df = awards.filter_awarded(
        awards.get_latest_records(processes_df, "fecha_publicacion")
    )
    history_df = (
        awarded_df.groupBy(*AWARD_GROUP_KEYS)
        .count()
        .withColumn("shelf", F.expr(_PARTITION_SQL))
    )
    history_df = materialize(
        history_df.hint("rebalance", "shelf"), "history", partition_by="shelf"
    )
    table = _open_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.includes(batch_id):
            # Safe to collect: the partition count grows with years, not with rows.
            partitions = [
                row[0]
                for row in batch_df.select(F.explode("shelves")).distinct().collect()
            ]
            pruned_history_df = history_df.filter(F.col("shelf").isin(partitions))
            table.upsert(
                _compute_upserts(batch_df, table.read(partitions), pruned_history_df),
                batch_id,
            )

    events_df = read_contracts(spark, contracts, pace).filter(
        F.col("event_date").isNotNull()
    )
    events_df = events_df.withColumn("publication_year", F.year("event_date"))
    first_events_df = keep_first_events(
        events_df.select(CONTRACT, "sequence_no", *AWARD_GROUP_KEYS),
        shelves=F.collect_set(F.expr(_PARTITION_SQL)),
    )
    return StreamJob(
        for_each_materialized_batch(first_events_df, upsert_batch, checkpoint, pace)
    )


def _open_table(spark: SparkSession, output: str) -> UpsertTable:
    delete_condition = "awards_so_far IS NULL"
    previous_partitions = "shelves"
    return UpsertTable(
        spark,
        output,
        _STORED_SCHEMA,
        CONTRACT,
        _PARTITION_SQL,
        delete_condition,
        previous_partitions,
    )


def _compute_upserts(
    batch_df: DataFrame, stored_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute running counts for new first events and contracts after them or the rows they replace.

    A first event missing a buyer or valid supplier gets a null count, which deletes its stored row.
    """
    has_parties = F.col("id_nit_entidad").isNotNull() & is_valid_supplier_id()
    position_columns = [*AWARD_GROUP_KEYS, "sequence_no"]
    replaced_df = stored_df.join(batch_df, CONTRACT, "left_semi")
    changes_df = (
        batch_df.filter(has_parties)
        .select(position_columns)
        .union(replaced_df.select(position_columns))
    )
    affected_groups_df = changes_df.groupBy(*AWARD_GROUP_KEYS).agg(
        F.min("sequence_no").alias("since")
    )
    retained_df = lookup(
        stored_df.join(batch_df, CONTRACT, "left_anti"),
        affected_groups_df,
        *AWARD_GROUP_KEYS,
        how="inner",
    )
    retained_df = materialize(retained_df, "staying")

    unchanged_df = retained_df.filter("sequence_no < since").select(
        *AWARD_GROUP_KEYS, "awards_so_far"
    )
    prior_counts = (
        history_df.select(*AWARD_GROUP_KEYS, "count")
        .union(unchanged_df)
        .groupBy(*AWARD_GROUP_KEYS)
    )
    subsequent_df = retained_df.filter("sequence_no >= since").select(
        CONTRACT, *position_columns
    )
    to_renumber_df = batch_df.filter(has_parties).unionByName(
        subsequent_df, allowMissingColumns=True
    )
    numbered_df = lookup(
        add_group_row_number(to_renumber_df, AWARD_GROUP_KEYS, [F.asc("sequence_no")]),
        prior_counts.agg(F.max("count").alias("before")),
        *AWARD_GROUP_KEYS,
    )
    running_count = F.coalesce("before", F.lit(0)) + F.col("position")
    alert_flag = to_alert_flag(running_count >= awards.CONCENTRATION_THRESHOLD)
    numbered_df = numbered_df.select(
        *batch_df.columns, running_count.alias("awards_so_far"), alert_flag
    )
    return numbered_df.unionByName(
        batch_df.filter(~has_parties), allowMissingColumns=True
    )
