"""Screening against a watchlist that is reloaded while the stream runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN
from tenderlens.indicators.watchlists import EXPOSED, Watchlist
from tenderlens.operators.combine import lookup, union_all
from tenderlens.sources.partitioned import create_empty_df
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming.checks import LOOKUP_KEYS
from tenderlens.streaming.contracts import (
    ALERT,
    CONTRACT,
    read_contracts,
    to_alert_flag,
)
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    for_each_materialized_batch,
)
from tenderlens.streaming.sinks import BatchLog

SCREENED_SCHEMA = (
    StructType()
    .add("sequence_no", LongType())
    .add(CONTRACT, StringType())
    .add(SNAPSHOT_DATE_COLUMN, DateType())
    .add(ALERT, StringType())
)


def open_screened_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, output, SCREENED_SCHEMA, "parquet")


def start_list_screening(
    spark: SparkSession,
    contracts: str,
    sources: Sources,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    watchlist: Watchlist = EXPOSED,
) -> StreamJob:
    """Screen each event's supplier against the latest watchlist snapshot as of its arrival date.

    Each micro-batch checks for new snapshots and reads only those that its events need.
    """
    snapshots = Snapshots(spark, sources)
    dataset = watchlist.dataset
    batch_log = open_screened_log(spark, output)

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_dates = F.array(*map(F.lit, snapshots.cut_dates(dataset))).cast(
            "array<date>"
        )
        effective_date = F.array_max(
            F.filter(snapshot_dates, lambda cutoff: cutoff <= F.col("arrival_date"))
        )
        date_rows = (
            batch_df.select("arrival_date").distinct().select(effective_date).collect()
        )
        snapshot_dfs = [
            snapshots.as_of(dataset, day)
            for day in {row[0] for row in date_rows}
            if day
        ]
        entries_df = watchlist.entries(
            union_all(snapshot_dfs or [create_empty_df(spark, dataset.schema)]),
            SNAPSHOT_DATE_COLUMN,
        )
        joined_df = lookup(
            batch_df.withColumn(SNAPSHOT_DATE_COLUMN, effective_date),
            entries_df,
            SNAPSHOT_DATE_COLUMN,
            "match_value",
        )
        batch_log.write(
            joined_df.select("*", to_alert_flag(F.col("entries").isNotNull())), batch_id
        )

    join_key_fn = LOOKUP_KEYS["supplier" if watchlist.kind == "id" else "supplier_name"]
    events_df = read_contracts(spark, contracts, pace).select(
        "sequence_no",
        CONTRACT,
        F.col("arrived_at").cast("date").alias("arrival_date"),
        join_key_fn().alias("match_value"),
    )
    return StreamJob(
        for_each_materialized_batch(events_df, screen_batch, checkpoint, pace)
    )
