"""Parallel reader for CSV with multiline quoted values, even in a single very large file.

Small and large files are split into records by the same grammar and use the same parser. A quote
opens a quoted value only at the start of a field; elsewhere (e.g. an inch mark) it is a literal.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.sources import blocks
from tenderlens.sources.blocks import BETWEEN_RECORDS, MAX_UNSPLIT_BYTES
from tenderlens.sources.files import has_file_larger_than

# In Java, an atomic group around a greedy quantifier is much faster than a possessive quantifier.
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_PLAIN_TEXT = r"(?>[^,\n]*)"
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_REST_OF_RECORD = rf'{_QUOTED_TEXT}"{_PLAIN_TEXT}(?:,{_FIELD})*+'
_CUT_SHORT = "ends inside a quoted value"


def read_csv(
    spark: SparkSession, path: str, max_unsplit_bytes: int = MAX_UNSPLIT_BYTES
) -> DataFrame:
    """Read a CSV file or directory with a header row, returning all columns as strings.

    The read fails on mismatched headers or a file truncated inside a quoted value. Columns with
    an empty or duplicate name are renamed to ``campo_<position>``.
    """
    header_row = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    records_df = _whole_file_records(
        blocks.read_small_files(spark, path, max_unsplit_bytes)
    )
    if has_file_larger_than(spark, path, max_unsplit_bytes):
        lines_df = blocks.read_large_file_fragments(
            spark, path, max_unsplit_bytes, "\n"
        )
        records_df = records_df.unionByName(_split_file_records(lines_df))
    return _parsed(
        records_df, next(csv.reader([header_row.value.removeprefix("\ufeff")]))
    )


def _whole_file_records(files_df: DataFrame) -> DataFrame:
    """Split whole files into records, appending a sentinel line to detect truncation.

    The sentinel matches as a separate record unless a quoted value is unterminated.
    """
    with_sentinel = F.concat("value", F.lit("\n\0\n"))
    matches_df = files_df.select(
        "file", F.regexp_extract_all(with_sentinel, F.lit(rf"\G({_RECORD})\n"))
    )
    is_complete = F.try_element_at("records", F.lit(-1)) == "\0"
    validated_records = F.when(is_complete, F.col("records")).otherwise(
        blocks.raise_file_error(_CUT_SHORT)
    )
    records_df = matches_df.toDF("file", "records").select(
        "file", F.posexplode(validated_records)
    )
    records_df = records_df.filter(F.col("col") != "\0").select(
        "file", "col", F.col("pos") == 0
    )
    return records_df.toDF("file", "value", "is_first")


def _split_file_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records by tracking quote state; brace depth is unused for CSV."""
    opens_quote = ~F.col("value").rlike(rf"^{_RECORD}\z")
    stays_in_quotes = ~F.col("value").rlike(rf"^{_REST_OF_RECORD}\z")
    transition = (
        opens_quote.cast("int"),
        stays_in_quotes.cast("int"),
        F.lit(0),
        F.lit(0),
    )

    def infer_in_quotes(values: Sequence[str]) -> bool:
        """Return whether the first unescaped quote is at the end of a field."""
        for line in values:
            _, quote, remainder = line.replace('""', "").partition('"')
            if quote:
                return remainder[:1] in ("", ",", "\r")
        return False

    return blocks.assemble_records(
        lines_df, "\n", transition, infer_in_quotes, BETWEEN_RECORDS, _CUT_SHORT
    )


def _parsed(records_df: DataFrame, header: list[str]) -> DataFrame:
    column_names = [
        name if name and name not in header[:i] else f"campo_{i + 1}"
        for i, name in enumerate(header)
    ]
    schema_ddl = ", ".join(f"_{i} string" for i in range(len(column_names)))
    line = F.col("value")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    parsed_row = F.from_csv(record, schema_ddl, {"escape": '"', "multiLine": "true"})
    expected_header = F.struct(*(F.lit(name or None) for name in header)).cast(
        f"struct<{schema_ddl}>"
    )
    header_error = blocks.raise_file_error(
        "and other files of its load have different headers"
    )
    is_data = F.when(~F.col("is_first"), record != "").when(
        parsed_row != expected_header, header_error
    )
    return (
        records_df.filter(is_data)
        .select(F.inline(F.array(parsed_row)))
        .toDF(*column_names)
    )
