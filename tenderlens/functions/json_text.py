"""Strict JSON parsing that preserves every scalar as its original text.

For duplicate keys, the last value is kept. Numbers are quoted before parsing, because Spark would
otherwise convert them to doubles and lose precision. Spark also ignores content after the first
value, so the input is parsed in an array between two sentinels to detect trailing content.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Matches from the previous match through the next number that is not in a string or key position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?>[^"0-9-]*)(?:"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"(?>[^"0-9-]*))*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct, or null unless ``text`` is one valid JSON object."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "_seal")]
    )
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), text_hash, F.lit('"}'))

    def has_valid_sentinels(items: Column) -> Column:
        return (items[0]["_seal"] == text_hash) & (items[2]["_seal"] == text_hash)

    return _parse_with_sentinels(sentinel, text, schema, has_valid_sentinels)


def parse_json_array(text: Column, element_type: DataType) -> Column:
    """Parse into structs or maps, or null unless ``text`` is one valid JSON array of objects."""

    def has_objects_only(items: Column) -> Column:
        return F.forall(items[1], F.isnotnull)

    return _parse_with_sentinels(
        F.lit("[]"), text, ArrayType(element_type), has_objects_only
    )


def _parse_with_sentinels(
    sentinel: Column,
    text: Column,
    data_type: DataType,
    is_valid: Callable[[Column], Column],
) -> Column:
    quoted_text = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    comma = F.lit(",")
    wrapped_json = F.concat(
        F.lit('{"items":['), sentinel, comma, quoted_text, comma, sentinel, F.lit("]}")
    )
    schema = StructType().add("items", ArrayType(data_type)).add("fault", StringType())

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        return F.when(
            parsed["fault"].isNull() & (F.size(items) == 3) & is_valid(items), items[1]
        )

    # Bind the result to a lambda variable so the JSON is parsed once rather than per reference.
    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _JSON_PARSER_OPTIONS)),
        extract_payload,
    )[0]
