"""Rules for parsing raw strings into typed values. Invalid values become null and never raise."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampType,
)

from tenderlens.functions import dates, numbers
from tenderlens.functions.identifiers import undecorated_id
from tenderlens.functions.text import empty_as_null

Parser = Callable[[Column], Column]

# The company registry uses earlier years as placeholders for unknown dates, e.g. 17000101.
MIN_REGISTRY_YEAR = 1959
# Delivery years that are known typos.
MISTYPED_DELIVERY_YEARS = (18, 202, 218, 219, 221)


@dataclass(frozen=True, eq=False)
class CleaningRule:
    """A target type and parser. ``parse_api`` handles fields whose API format differs."""

    data_type: DataType
    parse: Parser
    parse_api: Parser | None = None
    trims: bool = True

    def apply(self, text: Column, from_api: bool = False) -> Column:
        parse = self.parse_api if from_api and self.parse_api else self.parse
        return parse(F.trim(text) if self.trims else text)


def text_with_default(default: str) -> CleaningRule:
    return CleaningRule(
        StringType(), lambda text: F.coalesce(empty_as_null(text), F.lit(default))
    )


def decimal(precision: int, scale: int) -> CleaningRule:
    data_type = DecimalType(precision, scale)
    return CleaningRule(data_type, lambda text: numbers.to_number(text, data_type))


def _extract_leading_year(text: Column) -> Column:
    return F.substring(text, 1, 4).try_cast("int")


def _parse_registry_date(text: Column) -> Column:
    return F.when(
        _extract_leading_year(text) >= MIN_REGISTRY_YEAR, dates.parse_compact_date(text)
    )


def _parse_delivery_timestamp(text: Column) -> Column:
    return F.when(
        ~_extract_leading_year(text).isin(*MISTYPED_DELIVERY_YEARS),
        dates.fractional_time(text),
    )


TEXT = CleaningRule(StringType(), empty_as_null)
VERBATIM = CleaningRule(StringType(), empty_as_null, trims=False)
LINK = CleaningRule(StringType(), empty_as_null)
NAME = CleaningRule(StringType(), lambda text: F.upper(empty_as_null(text)))
FORMATTED_ID = CleaningRule(StringType(), undecorated_id)

INTEGER = CleaningRule(IntegerType(), numbers.integer_part)
NUMERIC_CODE = CleaningRule(
    StringType(), lambda text: numbers.integer_part(text).cast("string")
)
AMOUNT = CleaningRule(numbers.AMOUNT_TYPE, numbers.to_amount)
AMOUNT_WITH_COMMAS = CleaningRule(
    numbers.AMOUNT_TYPE, lambda text: numbers.to_amount(F.replace(text, F.lit(",")))
)
PERCENTAGE = decimal(7, 4)
MEASURE = decimal(10, 5)

MONTH_FIRST_DATE = CleaningRule(
    DateType(), dates.month_first_date, dates.leading_iso_date
)
DAY_FIRST_DATE = CleaningRule(DateType(), dates.day_first_date, dates.leading_iso_date)
ISO_DATE = CleaningRule(DateType(), dates.leading_iso_date)
REGISTRY_DATE = CleaningRule(DateType(), _parse_registry_date)

MONTH_FIRST_TIMESTAMP = CleaningRule(
    TimestampType(), dates.month_first_time, dates.iso_time
)
UNPADDED_MONTH_FIRST_TIMESTAMP = CleaningRule(
    TimestampType(), dates.unpadded_month_first_time, dates.iso_time
)
DAY_FIRST_TIMESTAMP = CleaningRule(
    TimestampType(), dates.day_first_time, dates.iso_time
)
YEAR_FIRST_TIMESTAMP = CleaningRule(TimestampType(), dates.year_first_time)
FRACTIONAL_TIMESTAMP = CleaningRule(TimestampType(), dates.fractional_time)
DELIVERY_TIMESTAMP = CleaningRule(TimestampType(), _parse_delivery_timestamp)
