"""Test helpers for building small DataFrames and comparing results with reference SQL."""

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.cleaning.layout import Dataset
from tenderlens.cleaning.transform import clean

CUTOFF_DATE = date(2024, 3, 31)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_cleaned_df(
    spark: SparkSession,
    dataset: Dataset,
    rows: list[dict],
    cutoff_date: date = CUTOFF_DATE,
) -> DataFrame:
    """Create a cleaned, typed DataFrame from rows with a subset of the dataset's raw fields."""
    schema = ", ".join(f"{field.column} string" for field in dataset.fields)
    return clean(create_df(spark, schema, rows), dataset, cutoff_date)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    normalized_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    values = [column.to_pylist() for column in normalized_columns]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(archive_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on an archive and return the schema (with Spark type names) and rows."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    column_info = connection.sql(f"DESCRIBE ({sql})").fetchall()
    dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in column_info
    ]
    return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, archive_dir: str, sql: str) -> int:
    """Assert the schema and rows (including duplicates) match the SQL result; return the row count."""
    expected_dtypes, expected_rows = run_sql(archive_dir, sql)
    assert result_df.dtypes == expected_dtypes
    actual = Counter(collect_sorted_rows(result_df))
    expected = Counter(expected_rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    return len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_read_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the file input row count of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
