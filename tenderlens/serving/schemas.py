"""Serving table schemas and row-level validation."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tenderlens.functions.numbers import AMOUNT_TYPE, to_number
from tenderlens.functions.text import empty_as_null, trim_to_null

ACCEPTED = "accepted"


@dataclass(frozen=True)
class TableColumn:
    name: str
    data_type: DataType
    required: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table schema with warehouse-style constraints. Input columns are matched by name."""

    columns: tuple[TableColumn, ...]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def verdict(self, df: DataFrame, empty_is_missing: bool = True) -> Column:
        """Return each row's first violation (missing, too_long, bad_amount, bad_value) or accepted.

        Lengths are measured in UTF-8 bytes, as in warehouses. Values are never truncated. Use
        ``empty_is_missing`` for rows read from files; in typed input, empty strings are valid.
        """
        checks_by_violation = {
            "missing": [],
            "too_long": [],
            "bad_amount": [],
            "bad_value": [],
        }
        source_types = {field.name: field.dataType for field in df.schema}
        for column in self.columns:
            raw_value, cast_value = _get_raw_and_cast_values(
                column, source_types.get(column.name)
            )
            if column.required:
                checks_by_violation["missing"].append(
                    F.isnull(raw_value if empty_is_missing else cast_value)
                )
            if column.max_bytes:
                checks_by_violation["too_long"].append(
                    F.octet_length(cast_value) > column.max_bytes
                )
            if source_types.get(column.name) != column.data_type:
                violation = (
                    "bad_amount"
                    if isinstance(column.data_type, DecimalType)
                    else "bad_value"
                )
                checks_by_violation[violation].append(
                    raw_value.isNotNull() & cast_value.isNull()
                )
        violations = [
            F.when(reduce(or_, checks), violation)
            for violation, checks in checks_by_violation.items()
            if checks
        ]
        return F.coalesce(*violations, F.lit(ACCEPTED))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast accepted rows to the table's schema, filling missing columns with null."""
        source_types = {field.name: field.dataType for field in df.schema}
        return df.select(
            [
                _get_raw_and_cast_values(c, source_types.get(c.name))[1].alias(c.name)
                for c in self.columns
            ]
        )

    def only(self, column_names: Collection[str]) -> "TableSchema":
        return TableSchema(
            tuple(column for column in self.columns if column.name in column_names)
        )

    def with_long_counts(self) -> "TableSchema":
        """Return this schema with integers widened to 64 bits, for inputs over two billion rows."""
        widened_columns = [
            (
                replace(column, data_type=LongType())
                if column.data_type == IntegerType()
                else column
            )
            for column in self.columns
        ]
        return TableSchema(tuple(widened_columns))


def _get_raw_and_cast_values(
    column: TableColumn, source_type: DataType | None
) -> tuple[Column, Column]:
    """Return the input value (null if missing) and that value cast to the column's type."""
    value = F.col(column.name) if source_type else F.lit(None)
    if source_type != StringType():
        return value, value.try_cast(column.data_type)
    if column.data_type == StringType():
        return empty_as_null(value), value
    trimmed = trim_to_null(value)
    if isinstance(column.data_type, DecimalType):
        return trimmed, to_number(trimmed, column.data_type)
    return trimmed, trimmed.try_cast(column.data_type)


INDICATOR_TABLE = TableSchema(
    (
        TableColumn(
            "nombre_grupo_indicador", StringType(), required=True, max_bytes=100
        ),
        TableColumn("nombre_indicador", StringType(), required=True, max_bytes=100),
        TableColumn("cantidad_irregularidades", IntegerType(), required=True),
        TableColumn("cantidad_contratos_irregularidades", IntegerType(), required=True),
        TableColumn("monto_total_irregularidades", AMOUNT_TYPE),
        TableColumn("cantidad_contratos_totales", IntegerType()),
        TableColumn("fecha_ejecucion", DateType()),
    )
)

ALERT_TABLE = TableSchema(
    (
        TableColumn("id_no_contrato", StringType(), required=True, max_bytes=100),
        TableColumn(
            "nombre_grupo_indicador", StringType(), required=True, max_bytes=100
        ),
        TableColumn("nombre_indicador", StringType(), required=True, max_bytes=100),
        TableColumn("tipo_alerta_irregularidad", StringType(), max_bytes=2),
        TableColumn("monto_contrato", AMOUNT_TYPE),
        TableColumn("window_start", TimestampType()),
        TableColumn("window_end", TimestampType()),
        TableColumn("fecha_ejecucion", TimestampType()),
    )
)
