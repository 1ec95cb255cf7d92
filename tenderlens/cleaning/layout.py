"""Classes that define an export's fields, cleaning rules and snapshot partitioning."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import DataType, DateType, StructField, StructType

from tenderlens.cleaning import rules
from tenderlens.cleaning.rules import CleaningRule

SNAPSHOT_DATE_COLUMN = "fecha_corte_datos"

# Name prefixes that identify undeclared date and amount columns.
_DATE_COLUMN_PATTERN = "fecha(?!_anio)"
_AMOUNT_COLUMN_PATTERN = "(monto|valor|saldo|presupuesto|recursos|sistema_general)(_|$)"


@dataclass(frozen=True)
class Field:
    """A snapshot column and its source header in the export."""

    column: str
    header: str
    rule: CleaningRule = rules.TEXT
    api_alias: str | None = None

    @property
    def api_name(self) -> str:
        """The API field name, derived from the header unless the API uses a shortened alias."""
        return self.api_alias or re.sub("[^a-z0-9]+", "_", self.header.lower()).strip(
            "_"
        )


@dataclass(frozen=True)
class DerivedField:
    """A snapshot column computed from cleaned columns."""

    column: str
    data_type: DataType
    value: Callable[[], Column]


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and cleaning configuration for an export and its snapshot.

    ``partition_by`` adds partition columns below the snapshot date, and ``keep`` filters the raw
    rows before parsing. Undeclared fields are typed by name prefix: dates use ``date_rule``,
    monetary values use the amount rule, and ``other_rules`` maps additional patterns to rules.
    """

    name: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    date_rule: CleaningRule = rules.MONTH_FIRST_DATE
    other_rules: tuple[tuple[str, CleaningRule], ...] = ()
    derived: tuple[DerivedField, ...] = ()
    keep: Callable[[], Column] | None = None

    def __repr__(self) -> str:
        return f"Dataset({self.name})"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.rule.data_type) for field in self.fields]
            + [
                StructField(derived.column, derived.data_type)
                for derived in self.derived
            ]
            + [StructField(SNAPSHOT_DATE_COLUMN, DateType())]
        )

    def rule_for(self, column: str) -> CleaningRule:
        """Return the column's declared cleaning rule, or infer one from its name."""
        for field in self.fields:
            if field.column == column:
                return field.rule
        prefix_rules = (
            *self.other_rules,
            (_DATE_COLUMN_PATTERN, self.date_rule),
            (_AMOUNT_COLUMN_PATTERN, rules.AMOUNT),
        )
        return next(
            (rule for pattern, rule in prefix_rules if re.match(pattern, column)),
            rules.TEXT,
        )


def normalize_column_name(header: str) -> str:
    """Convert a header to ASCII snake_case, e.g. "Días Adicionados" to ``dias_adicionados``."""
    ascii_header = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return re.sub("[^a-z0-9]+", "_", ascii_header.lower()).strip("_")
