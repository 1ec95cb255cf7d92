import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tenderlens.llm import queries
from tenderlens.llm.bpe import BytePairCodec
from tenderlens.llm.word_cuts import PreTokenizer
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, settings, collect_sorted_rows

FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85", "　", "\x00", "﻿"],
    *[
        "'",
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "l",
        "d",
        "S",
        "a",
        "aaa",
        "the",
        "é",
        "é",
    ],
    *[
        "0",
        "12",
        "½",
        "٣",
        ".",
        "...",
        "!",
        "=",
        "語",
        "😀",
        "<|endoftext|>",
        "<|endoftext",
        "|>",
    ],
]


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("block_bytes", [2, 2**20])
def test_random_text_encoding_matches_library(codec, library, monkeypatch, block_bytes):
    monkeypatch.setattr("tenderlens.llm.texts.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("tenderlens.llm.bpe.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("tenderlens.llm.bpe.BATCH_BYTES", 10_000)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(8000)]
    ids = codec._encode_batch(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert codec._decode_batch(ids).to_pylist() == texts


def test_merges_match_library_across_vocabulary(codec, library):
    rng = random.Random(1)
    texts = [library.decode(rng.sample(range(50_257), 40), False) for _ in range(100)]
    ids = codec._encode_batch(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == encode_with_library(library, texts)


def test_pre_tokenization_matches_library_across_unicode(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    text = "".join(map(chr, code_points))
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        word.decode() for word in PreTokenizer([]).cut([text])[0].as_py()
    ] == expected


def test_edge_case_rows_round_trip_in_small_batches(spark, codec, library):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 100_001,
        " " * 5000,
        generate_text(random.Random(2), 200_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [(None, "no id"), *enumerate(texts)])
    )
    encoded_df = docs_df.select("doc_id", codec.encode(docs_df.text).alias("ids"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        _, ids, decoded = zip(
            *collect_sorted_rows(encoded_df.select("*", codec.decode(encoded_df.ids)))
        )
    assert list(ids) == encode_with_library(library, ["no id", *texts])
    assert list(decoded) == ["no id", "", *texts[1:]]
    empty_df = create_documents_df(spark, [])
    assert collect_sorted_rows(empty_df.select(codec.encode(empty_df.text))) == []


def test_decoding_arbitrary_ids_matches_library(spark, codec, library):
    rng = random.Random(3)
    id_sequences = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=6) for _ in range(300)
    ]
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        list(enumerate([*id_sequences, None, [None, -1, 64]])),
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(ids_df.select("n", codec.decode(ids_df.ids)))
    ]
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_library(spark, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = get_data_dir("sf0.001")
    text_by_id = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(queries.token_digests(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(text_by_id[doc_id]),
        )
        for doc_id, ids in zip(
            text_by_id, encode_with_library(library, text_by_id.values())
        )
    ]
