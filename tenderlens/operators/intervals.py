"""Point-in-interval joins that avoid generating every row and period pair."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.combine import lookup


def join_covering_periods(
    df: DataFrame, periods: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Keep the rows whose ``date_col`` falls within a period with the same key.

    ``periods`` has the key, ``first_day`` and ``last_day``, both inclusive; a null ``last_day``
    is open-ended. Adds ``periods`` (the number of matching periods) and ``since`` (their earliest
    ``first_day``).

    Runs a sweep line over the period boundaries and row dates, so each key's window holds at
    most one row per calendar day, regardless of the number of rows and periods.
    """
    periods = periods.withColumn(
        "last_day", F.coalesce("last_day", F.lit(date.max))
    ).filter(F.col(key).isNotNull() & (F.col("first_day") <= F.col("last_day")))
    candidates = lookup(
        df.filter(F.col(date_col).isNotNull()),
        periods.select(key).distinct(),
        key,
        how="left_semi",
    )
    start_events = periods.select(
        key, F.col("first_day").alias(date_col), F.lit(1).alias("opens")
    )
    end_events = periods.select(key, F.col("last_day").alias(date_col), "first_day")
    timeline = (
        candidates.select(key, date_col)
        .unionByName(start_events, allowMissingColumns=True)
        .unionByName(end_events, allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(
            F.count("opens").alias("opened"),
            F.count("first_day").alias("closed"),
            F.min("first_day").alias("first_day"),
        )
    )
    asc_window = Window.partitionBy(key).orderBy(date_col)
    desc_window = Window.partitionBy(key).orderBy(F.desc(date_col))
    # If any period is active, the earliest start among unexpired periods is from an active one.
    coverage = timeline.select(
        key,
        date_col,
        (
            F.sum(F.col("opened") - F.col("closed")).over(asc_window) + F.col("closed")
        ).alias("periods"),
        F.min("first_day").over(desc_window).alias("since"),
    )
    return lookup(
        candidates, coverage.filter(F.col("periods") > 0), key, date_col, how="inner"
    )
