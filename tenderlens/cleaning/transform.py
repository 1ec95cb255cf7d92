"""Parse raw string columns into typed columns in a single projection, without a shuffle."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN, Dataset


def clean(
    raw_df: DataFrame, dataset: Dataset, cut_date: date, from_api: bool = False
) -> DataFrame:
    """Apply a dataset's cleaning rules to raw data that already uses the snapshot column names.

    An existing snapshot date column is preserved; otherwise it is set to ``cut_date``. Undeclared
    columns follow the declared ones. Duplicates and rows with invalid values are retained.
    """
    declared_columns = [field.column for field in dataset.fields]
    input_columns = raw_df.columns
    extra_columns = [
        column for column in input_columns if column not in dataset.schema.names
    ]
    snapshot_date = (
        F.col(SNAPSHOT_DATE_COLUMN)
        if SNAPSHOT_DATE_COLUMN in input_columns
        else F.lit(cut_date).alias(SNAPSHOT_DATE_COLUMN)
    )
    if dataset.keep:
        raw_df = raw_df.filter(dataset.keep())
    typed_df = raw_df.select(
        *(
            _parse_column(dataset, name, from_api)
            for name in declared_columns + extra_columns
        ),
        snapshot_date
    )
    if not dataset.derived:
        return typed_df
    derived_columns = [field.value().alias(field.column) for field in dataset.derived]
    return typed_df.select(
        *declared_columns, *derived_columns, *extra_columns, SNAPSHOT_DATE_COLUMN
    )


@cache
def _parse_column(dataset: Dataset, column: str, from_api: bool) -> Column:
    return dataset.rule_for(column).apply(F.col(column), from_api).alias(column)
