"""Parallel reader for files that each contain a single, possibly very large, JSON array.

Spark reads such a file in a single task, so large files are first split into their top-level
objects, regardless of line breaks. Small and large files then go through the same parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from tenderlens.functions.json_text import parse_json_array
from tenderlens.sources import blocks
from tenderlens.sources.blocks import MAX_UNSPLIT_BYTES
from tenderlens.sources.files import has_file_larger_than

MAX_FIELDS = 10_000

_INVALID_ARRAY_ERROR = "is not one whole JSON array of the expected objects"


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_other_fields: bool = False,
    max_unsplit_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Read one row per object; ``keep_other_fields`` adds fields not in ``schema`` as strings.

    To prevent silent data loss, a file of any size fails the read unless it is exactly one array.
    This rejects truncated files, concatenated pages and JSON Lines.
    """
    arrays_df = blocks.read_small_files(spark, path, max_unsplit_bytes)
    if has_file_larger_than(spark, path, max_unsplit_bytes):
        fragments_df = blocks.read_large_file_fragments(
            spark, path, max_unsplit_bytes, "}"
        )
        arrays_df = arrays_df.union(
            _wrap_in_arrays(_assemble_top_level_records(fragments_df))
        )
    if keep_other_fields:
        extra_fields = [
            name for name in _collect_field_names(arrays_df) if name not in schema.names
        ]
        schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in extra_fields)]
        )
    return arrays_df.select(F.inline(_parse_objects(schema)))


def _parse_objects(object_type: DataType) -> Column:
    return F.coalesce(
        parse_json_array(F.col("value"), object_type),
        blocks.raise_file_error(_INVALID_ARRAY_ERROR),
    )


def _collect_field_names(arrays_df: DataFrame) -> list[str]:
    objects_df = arrays_df.select(
        F.explode(_parse_objects(MapType(StringType(), StringType())))
    )
    names = (
        objects_df.select(F.explode(F.map_keys("col"))).distinct().take(MAX_FIELDS + 1)
    )
    if len(names) > MAX_FIELDS:
        raise ValueError(f"an export has more than {MAX_FIELDS} fields")
    return sorted(name for (name,) in names)


def _wrap_in_arrays(records_df: DataFrame) -> DataFrame:
    """Wrap each record in its own JSON array, or return null if it is not valid array content.

    A record is the preceding bracket or comma followed by an object without its closing brace.
    The last record is the file's closing bracket.
    """
    value = F.col("value")
    is_first = F.col("is_first")
    is_object = (
        value.rlike(r"^\s*,\s*\{") & ~is_first | value.rlike(r"^\s*\[\s*\{") & is_first
    )
    is_array_end = (
        value.rlike(r"^\s*\]\s*\z") & ~is_first
        | value.rlike(r"^\s*\[\s*\]\s*\z") & is_first
    )
    singleton_array = F.concat(
        F.lit("["), F.substr(value, F.instr(value, "{")), F.lit("}]")
    )
    return records_df.select(
        "file", F.when(is_object, singleton_array).when(is_array_end, "[]")
    )


def _assemble_top_level_records(fragments_df: DataFrame) -> DataFrame:
    """Assemble fragments into top-level records by tracking quote state and brace depth.

    A fragment with an odd number of quotes toggles the quote state. Its depth change is its
    opening braces minus its own closing brace, counting only braces outside strings.
    """
    tokens = F.regexp_replace("value", r'(?s)\\.|[^"{\\]++|\\', "")
    unquoted_braces = F.length(F.regexp_replace(tokens, '"[^"]*+"?', ""))
    total_braces = F.length(F.replace(tokens, F.lit('"')))
    quote_parity = (F.length(tokens) - total_braces) % 2
    transition = (
        quote_parity,
        1 - quote_parity,
        unquoted_braces - (1 - quote_parity),
        total_braces - unquoted_braces - quote_parity,
    )

    def infer_in_quotes(values: Sequence[str]) -> bool:
        """Assume an open string unless a brace, comma or bracket follows the closing brace."""
        return values[0].lstrip()[:1] not in ("", ",", "]")

    # The final depth is -1 because the last fragment (the bracket) is counted as closing a brace.
    return blocks.assemble_records(
        fragments_df,
        "}",
        transition,
        infer_in_quotes,
        final_state=(0, -1),
        fault=_INVALID_ARRAY_ERROR,
    )
