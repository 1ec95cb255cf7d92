"""Helpers for passing texts to Python UDFs in size-limited batches and tokenizing them.

Texts are passed as UTF-8 bytes, with nulls treated as empty. Whitespace means the space character
and the characters from tab through carriage return.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tenderlens.llm.arrays import find_runs

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
BLOCK_BYTES = 2**20

_WHITE_SPACE = re.compile(rb"\s")
_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or not byte.isascii() else _MARK
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# One random number for each byte value at each of 32 positions in a token.
_POSITION_HASH_TABLE = np.random.PCG64(0).random_raw(32 * 256).view(np.int64)


def to_arrow_binary(text: Column) -> Column:
    """Cast text to binary, and cap Arrow batches at 8 MiB unless the session has its own limit."""
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return F.coalesce(text.cast("binary"), F.lit(b""))


def apply_text_udf(
    func: Callable[[bytes], object], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to each text using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def for_each_text(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return for_each_text(to_arrow_binary(text))


def blocks(text: bytes, edge: re.Pattern = _WHITE_SPACE) -> Iterator[bytes]:
    """Split a text into blocks of about 1 MiB, only at word boundaries matched by ``edge``."""
    start = 0
    while start < len(text):
        match = edge.search(text, start + BLOCK_BYTES)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a text."""
    return apply_text_udf(
        lambda value: sum(len(block.split()) for block in blocks(value)), text, "long"
    )


def token_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per token (a run of alphanumerics or of ASCII symbols), in order."""
    return np.concatenate([np.empty(0, np.int64), *map(_hash_tokens, blocks(text))])


def _hash_tokens(block: bytes) -> np.ndarray:
    """Hash all tokens in a block with vectorized tabulation hashing."""
    byte_values = np.frombuffer(block, np.uint8)
    byte_classes = _BYTE_CLASSES.take(byte_values)
    starts, lengths = find_runs(byte_classes)
    positions = np.arange(len(byte_values)) - starts.repeat(lengths)
    hashes = np.add.reduceat(
        _POSITION_HASH_TABLE.take((positions & 31) << 8 | byte_values), starts
    )
    return hashes[byte_classes[starts] != _SPACE]
