"""Normalization helpers for free text and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return empty_as_null(F.trim(text))


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a name for matching, preserving accents."""
    return F.upper(trim_to_null(name))


def folded_name(name: Column | str) -> Column:
    """Strip accents and non-alphanumeric characters from an already uppercased name."""
    return F.regexp_replace(F.translate(name, "ÁÉÍÓÚÜÑ", "AEIOUUN"), "[^A-Z0-9]+", "")
