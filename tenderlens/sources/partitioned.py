"""Reads and dynamic partition overwrites for Hive-style partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.sources.files import HadoopFileSystem

# JSON Lines repeats every field name and label. Gzip is not splittable, so cap the file size.
COMPRESSED_JSON = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def replace_partitions(
    df: DataFrame,
    table_path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged.

    Every task writes its own files, so a skewed partition value needs no shuffle and
    causes no straggler task.
    """
    writer = df.write.format(file_format).options(**options).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
        table_path
    )


def read_partition(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    partition: str = "",
    file_format: str = "parquet",
) -> DataFrame:
    """Read one ``column=value`` partition, or all partitions if none is specified.

    Other partitions are not listed. A missing path returns no rows; a corrupt file fails the read.
    """
    path = f"{table_path}/{partition}"
    if not HadoopFileSystem(spark).exists(path):
        return create_empty_df(spark, schema)
    reader = spark.read.format(file_format).schema(schema)
    return (
        reader.options(basePath=table_path, mode="FAILFAST")
        .load(path)
        .select(schema.names)
    )
