"""Byte-level BPE encoding and decoding, with token IDs matching the ``tokenizers`` library.

Each task processes its partition in batches of a few MiB. It pre-tokenizes the texts into words,
concatenates the distinct words, and applies merges to all of them at once (see ``pair_index``).
No shuffle is needed. The operators are column functions, so duplicate rows, empty inputs and
other columns pass through as in any projection.
"""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.llm.arrays import find_runs
from tenderlens.llm.pair_index import GAP, MergeTable, PairIndex
from tenderlens.llm.texts import BATCH_BYTES, BLOCK_BYTES, blocks, to_arrow_binary
from tenderlens.llm.word_cuts import PreTokenizer

# Vocabulary files map these bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_DECODE_BATCH_SIZE = 2**18


class BytePairCodec:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file, which is read only on the driver.

    The file's truncation, padding and post-processing settings are not applied. Added tokens,
    such as end-of-text, are encoded as their own IDs wherever their strings occur.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocab[byte_to_char[byte]] for byte in range(256)], np.int32
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._cutter = PreTokenizer(self._added)
        # Whitespace after a visible character is always a word boundary, except in added tokens.
        spans_whitespace = any(re.search(r"\S\s", token) for token in self._added)
        self._block_edge = re.compile(
            rb"(?!)" if spans_whitespace else rb"(?<=[!-~])\s"
        )

        codepoint_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        id_to_bytes = {
            token_id: text.encode() for text, token_id in self._added.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(codepoint_to_byte).encode(
                    "latin-1"
                )
        # The extra empty entry at the end is the fallback for unknown IDs.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs without truncation. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return self._encode_batch(texts)

        return encode_texts(to_arrow_binary(text))

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to text. A null array gives an empty string.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self._decode_batch(id_lists)

        return decode_ids(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""

        @F.arrow_udf("ids array<int>, decoded string")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_batch(ids)], ["ids", "decoded"]
            )

        return encode_and_decode(to_arrow_binary(text))

    def _encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, chunking long ones so the pair index never holds much more than a batch."""
        chunks_by_text = [
            list(blocks(text.as_py(), self._block_edge)) for text in texts
        ]
        chunks = list(chain.from_iterable(chunks_by_text))
        batches = _batch_by_size([*map(len, chunks)], BATCH_BYTES + BLOCK_BYTES)
        encoded = [self._encode_parts(chunks[batch]) for batch in batches]
        ids = pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()
        chunk_offsets = np.cumsum([0, *map(len, chunks_by_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def _encode_parts(self, chunks: list[bytes]) -> pa.ListArray:
        """Encode chunks. Pre-tokenization is memory-intensive, so it runs one block at a time."""
        words = pa.concat_arrays(
            self._cutter.cut(
                [chunk.decode(errors="replace") for chunk in chunks[block]]
            )
            for block in _batch_by_size([*map(len, chunks)], BLOCK_BYTES)
        )
        # Prepend the added tokens so they come first in the dictionary of distinct words.
        added_tokens = pa.array(list(self._added), pa.binary())
        dict_encoded = pa.concat_arrays(
            [added_tokens, words.values]
        ).dictionary_encode()
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], _TOKEN_IDS_TYPE
        )
        word_ids = self._encode_words(dict_encoded.dictionary[len(added_tokens) :])
        ids = pa.concat_arrays([added_ids, word_ids]).take(
            dict_encoded.indices[len(added_tokens) :]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # 0xFF never occurs in valid UTF-8, so it is safe to use as a word separator.
        word_bytes = np.frombuffer(
            b"\xff".join([b"", *words.to_pylist(), b""]), np.uint8
        )
        symbols = np.where(word_bytes == 0xFF, GAP, self._byte_ids[word_bytes])
        merged = PairIndex(symbols, self._merges).merged()
        separator_indices = np.flatnonzero(merged == GAP)
        offsets = (separator_indices - np.arange(len(separator_indices))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, merged[merged != GAP])

    def _decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_pylist()
        texts = [
            self._decode_lists(id_lists[batch])
            for batch in _batch_by_size(sizes, _DECODE_BATCH_SIZE)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), token_bytes), b""
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )


def _batch_by_size(sizes: list[int], target_size: int) -> list[slice]:
    """Return slices of consecutive items whose ``sizes`` sum to roughly ``target_size``."""
    starts, lengths = find_runs(np.cumsum([0, *sizes])[:-1] // target_size)
    return list(map(slice, starts.tolist(), (starts + lengths).tolist()))


def _bytes_to_unicode() -> dict[int, str]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    remapped = {byte: chr(256 + i) for i, byte in enumerate(non_printable)}
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | remapped


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
