"""Parallel parsing of large files whose records may span multiple lines.

A reader that starts in the middle of a file cannot know whether it is inside a record, so the
file is read as separator-delimited fragments, which Spark can split into blocks (input splits).
Each task infers its block's initial parser state from the first fragments, assembles the fragments
into records and emits a block summary. The summaries determine each block's actual initial state,
and a block is reprocessed only if the inferred state was wrong. Only records that cross a block
boundary are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.sources.scratch import materialize

# Files up to this size are read whole, each by a single task.
MAX_UNSPLIT_BYTES = 2**24

BLOCK_KEYS = ("file", "block")

# (1 if inside a quoted string else 0, brace nesting depth)
ParserState = tuple[int, int]
BETWEEN_RECORDS = (0, 0)


def read_small_files(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Return one row per ``file`` of up to ``max_bytes``, with its full text as ``value``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    value = _strip_byte_order_mark(F.col("value")).alias("value")
    return files_df.where(_is_small_file(max_bytes)).select(_file_path_column(), value)


def read_large_file_fragments(
    spark: SparkSession, path: str, max_bytes: int, separator: str
) -> DataFrame:
    """Split files over ``max_bytes`` on ``separator``, preserving order within each ``block``."""
    fragments_df = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    block = F.col("_metadata.file_block_start").alias("block")
    return fragments_df.where(~_is_small_file(max_bytes)).select(
        _file_path_column(), block, "value"
    )


def assemble_records(
    fragments_df: DataFrame,
    separator: str,
    transition: Sequence[Column],
    infer_in_quotes: Callable[[Sequence[str]], bool],
    final_state: ParserState,
    fault: str,
) -> DataFrame:
    """Assemble fragments into records with ``file``, ``value`` and ``is_first`` (in file) columns.

    ``transition`` describes a fragment's state change as four integers: the quote state after it
    when starting outside and inside quotes, then the change in brace depth for each case.
    ``infer_in_quotes`` guesses from a block's first fragments whether it starts inside quotes;
    a wrong guess affects only performance.

    Trailing content after a file's last record is also returned as a record. A file that does not
    end in ``final_state`` raises ``ValueError`` with ``fault`` in the message.
    """
    transition_columns = (
        column.alias(f"effect_{i}") for i, column in enumerate(transition)
    )
    fragments_df = fragments_df.select(*BLOCK_KEYS, "value", *transition_columns)
    parts_df = _split_blocks(fragments_df, separator, infer_in_quotes, {})

    file_states = {}
    corrected_states = {}
    expected_sizes = {}
    for file, block, size, assumed_state, exit_states in _collect_block_summaries(
        parts_df
    ):
        in_quotes, depth = file_states.get(file, BETWEEN_RECORDS)
        if assumed_state != [in_quotes, depth]:
            corrected_states[file, block], expected_sizes[file, block] = (
                in_quotes,
                depth,
            ), size
        ends_in_quotes, depth_delta = exit_states[in_quotes]
        file_states[file] = ends_in_quotes, depth + depth_delta
    if malformed_files := [
        file for file in file_states if file_states[file] != final_state
    ]:
        raise ValueError(f"{malformed_files[0]} {fault}")

    if corrected_states:
        # Filtering on the file column alone would prune files and change how Spark splits the rest.
        needs_reparse = F.concat_ws(" ", *BLOCK_KEYS).isin(
            [f"{file} {offset}" for file, offset in corrected_states]
        )
        reparsed_df = _split_blocks(
            fragments_df.where(needs_reparse),
            separator,
            infer_in_quotes,
            corrected_states,
        )
        if {
            (file, block): size
            for file, block, size, *_ in _collect_block_summaries(reparsed_df)
        } != expected_sizes:
            raise RuntimeError(
                "the files were split into other blocks when they were read again"
            )
        parts_df = parts_df.where(~needs_reparse).unionByName(reparsed_df)
    return _merge_record_parts(parts_df, separator)


def raise_file_error(fault: str) -> Column:
    """Return an expression that fails the job with an error naming the row's ``file``."""
    return F.raise_error(F.concat("file", F.lit(f" {fault}")))


def _split_blocks(
    fragments_df: DataFrame,
    separator: str,
    infer_in_quotes: Callable[[Sequence[str]], bool],
    known_states: dict[tuple[str, int], ParserState],
) -> DataFrame:
    """Split each block into a leading ``edge``, complete ``record`` rows and a trailing ``edge``.

    A block's last part holds any text after its last record, plus the block summary in ``sums``:
    the fragment count (``size``), the initial state used (``assumed``), and the exit states when
    starting outside and inside quotes (``exits``).
    """
    schema = StructType.fromDDL(
        "file string, block long, value string, leads boolean, ends boolean,"
        " sums struct<size long, assumed array<long>, exits array<array<long>>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_transition(state: ParserState, transition: Sequence[int]) -> ParserState:
        in_quotes, depth = state
        return transition[in_quotes], depth + transition[2 + in_quotes]

    def infer_initial_state(
        offset: int, values: Sequence[str], transitions: Sequence[tuple]
    ) -> ParserState:
        """Infer a block's initial state, taking its depth from the unmatched closing braces ahead.

        The last fragment is skipped because a file's final fragment has no closing brace.
        """
        if offset == 0:
            return BETWEEN_RECORDS
        in_quotes = int(infer_in_quotes(values))
        lookahead_states = accumulate(
            transitions[:-1], apply_transition, initial=(in_quotes, 0)
        )
        return in_quotes, -min(depth for _, depth in lookahead_states)

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def to_record_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.record_batch([*zip(*rows)], schema=arrow_schema)

        def build_trailing_part() -> tuple:
            remainder = separator.join(buffer) if buffer else None
            return (
                *block_key,
                remainder,
                is_leading,
                False,
                (size, assumed_state, exit_states),
            )

        block_key = None
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            files, offsets, texts, *transition_columns = columns
            output_rows, rows = [], zip(files, offsets, texts, zip(*transition_columns))
            for group_key, block_rows in groupby(rows, lambda row: row[:2]):
                _, _, values, transitions = zip(*block_rows)
                if group_key != block_key:
                    output_rows += [build_trailing_part()] if block_key else []
                    block_key, buffer, is_leading, size, exit_states = (
                        group_key,
                        [],
                        True,
                        0,
                        ((0, 0), (1, 0)),
                    )
                    assumed_state = known_states.get(block_key) or infer_initial_state(
                        block_key[1], values, transitions
                    )
                size += len(values)
                for value, transition in zip(values, transitions):
                    buffer.append(value)
                    exit_states = apply_transition(
                        exit_states[0], transition
                    ), apply_transition(exit_states[1], transition)
                    in_quotes, depth_delta = exit_states[assumed_state[0]]
                    if not in_quotes and assumed_state[1] + depth_delta <= 0:
                        output_rows.append(
                            (*block_key, separator.join(buffer), is_leading, True, None)
                        )
                        buffer, is_leading = [], False
            yield from to_record_batches(output_rows)
        yield from to_record_batches([build_trailing_part()] if block_key else [])

    parts_df = fragments_df.mapInArrow(assemble_fragments, schema)
    is_interior = F.col("ends") & ~F.col("leads")
    value = F.col("value")
    part_columns = {
        "record": F.when(is_interior, value),
        "edge": F.when(~is_interior, value),
    }
    return materialize(parts_df.withColumns(part_columns).drop("value"), "records")


def _filter_boundary_parts(parts_df: DataFrame) -> DataFrame:
    """Return the parts at block boundaries; Parquet statistics skip pages without nulls."""
    return parts_df.where(F.col("record").isNull())


def _collect_block_summaries(parts_df: DataFrame) -> list[Row]:
    """Collect one summary row per input split, sorted by file and offset."""
    return sorted(
        _filter_boundary_parts(parts_df)
        .where(~F.col("ends"))
        .select(*BLOCK_KEYS, "sums.*")
        .collect()
    )


def _merge_record_parts(parts_df: DataFrame, separator: str) -> DataFrame:
    # A block has at most two boundary parts.
    file_window = Window.partitionBy("file").orderBy("block", F.desc("leads"))
    record_index = F.count_if("ends").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("block", "edge")))["edge"]
    boundary_df = (
        _filter_boundary_parts(parts_df)
        .where(F.col("edge").isNotNull())
        .withColumn("number", record_index)
        .groupBy("file", "number")
        .agg(F.array_join(sorted_parts, separator).alias("value"))
        .select("file", "value", (F.col("number") == 0).alias("is_first"))
    )
    interior_df = parts_df.where(F.col("record").isNotNull())
    return boundary_df.union(interior_df.select("file", "record", F.lit(False)))


def _is_small_file(max_bytes: int) -> Column:
    return F.col("_metadata.file_size") <= max_bytes


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
