"""Helpers for parsing numeric strings and aggregating monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

AMOUNT_TYPE = DecimalType(30, 3)

# Stricter than Spark's cast, which ignores tabs and accepts non-ASCII digits.
_MANTISSA_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)"
# A value whose exponent exceeds its string length by this much is out of range for every type.
_EXPONENT_LIMIT = 400
_HIGH_PRECISION_TYPE = DecimalType(38, 18)


def to_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal string, rounding half away from zero. Invalid input or overflow returns null.

    Extreme exponents such as 1e-999999999 are handled before the cast, which would stall the task.
    """
    exponent = F.regexp_extract(
        text, _MANTISSA_PATTERN + r"[eE]([+-]?\d++)\z", 1
    ).try_cast("double")
    max_exponent = F.length(text) + _EXPONENT_LIMIT
    sanitized = (
        F.when(text.rlike(_MANTISSA_PATTERN + r"\z"), text)
        .when(exponent.isNull(), None)
        .when((exponent < -max_exponent) | text.rlike("^[+-]?[0.]++[eE]"), "0")
        .when(exponent <= max_exponent, text)
    )
    return sanitized.try_cast(data_type)


def to_amount(text: Column) -> Column:
    return to_number(text, AMOUNT_TYPE)


def integer_part(text: Column) -> Column:
    """Truncate a numeric string to a 32-bit integer: "05" and "5.7" both return 5."""
    return to_number(text, DecimalType(38, 28)).try_cast("int")


def is_numerically_less(left: Column, right: Column) -> Column:
    """Check ``left < right`` for numeric strings of any magnitude; null if either is not numeric.

    Compares as doubles for range, and falls back to decimals when double precision is insufficient.
    """
    left_double = to_number(left, DoubleType())
    right_double = to_number(right, DoubleType())
    needs_decimal = (left != right) & (left_double == right_double)
    is_less_as_decimal = F.coalesce(
        *(
            left.try_cast(dtype) < right.try_cast(dtype)
            for dtype in (_HIGH_PRECISION_TYPE, DecimalType(38, 3))
        )
    )
    return F.when(needs_decimal, is_less_as_decimal).otherwise(
        left_double < right_double
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly, returning null if there are none or the sum overflows the type."""
    return F.sum(amount).try_cast(AMOUNT_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning zero if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))
