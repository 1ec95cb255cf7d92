import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from tenderlens.llm import layers, queries, secret_scan
from tests.llm.corpus import DOCS_SCHEMA, create_documents_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

# All credentials in this file are fake test values.
FAKE_AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
PASSWORD_ASSIGNMENT = "password=made-up"
HEX_TOKEN = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "references": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "urlsafe": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "wrapped": lambda data: base64.encodebytes(data).strip(),
    "indented": lambda data: base64.encodebytes(data).strip().replace(b"\n", b"\n    "),
}
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def scan(
    text: str | bytes, max_expansion: int = secret_scan.MAX_EXPANSION
) -> list[tuple]:
    raw = text if isinstance(text, bytes) else text.encode()
    spans, complete = secret_scan._scan(raw, secret_scan.RULES, max_expansion)
    assert complete
    return spans


def find_reference_spans(text: str) -> list[str]:
    key_pattern = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_plaintext_spans_match_brute_force_and_are_subset_of_all_spans(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Token", "toKen", "API_KEY", "apikey", "ſecret", "passwd", *"==: \"'"]
    parts += [
        "abc",
        "12345",
        "😀",
        "\n",
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:-1],
        HEX_TOKEN[:23],
        HEX_TOKEN,
        "%3D",
        "\\u0041",
        "&",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    texts += [None, "", texts[0], "word " * 500_000 + PASSWORD_ASSIGNMENT]
    with_conflicting_columns(create_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans, encoded_count, complete) in zip(
        texts, rows, strict=True
    ):
        expected, actual = find_reference_spans(text or ""), (
            spans.split(",") if spans else []
        )
        assert counts == [
            sum(s.startswith(r.kind) for s in expected) for r in secret_scan.RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in actual if span in expected] == expected
        assert complete and encoded_count == len(actual) - len(expected)
    assert any(row[-2] for row in rows)


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    cases = {
        f"😀 {PASSWORD_ASSIGNMENT}": ([1, 0, 0], "assign:2:18", "assign:2:18"),
        f'Token = "{HEX_TOKEN}"': (
            [1, 0, 1],
            "assign:0:41,hex:9:41",
            "assign:0:41,hex:9:41",
        ),
        f"apikey:{FAKE_AWS_ACCESS_KEY}": (
            [1, 1, 0],
            "assign:0:27,access:7:27",
            "assign:0:27,access:7:27",
        ),
        "password=short": ([0, 0, 0], "", ""),
        quote(PASSWORD_ASSIGNMENT): ([0, 0, 0], "", "assign:0:18"),
    }
    create_documents_df(spark, list(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    assert [row[1:6] for row in rows] == [
        (*counts, hashlib.sha256(plaintext_spans.encode()).hexdigest(), all_spans)
        for counts, plaintext_spans, all_spans in cases.values()
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    for rows in ([], [(None, FAKE_AWS_ACCESS_KEY)] * 2):
        docs_df = create_df(spark, DOCS_SCHEMA, rows)
        result_df = docs_df.select(
            "doc_id", secret_scan.find_secrets(docs_df.text)["spans"]["kind"]
        )
        assert collect_sorted_rows(result_df) == [(None, ["access"])] * len(rows)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(depth):
    transforms = ENCODERS | COMPRESSORS
    for *inner, outer in itertools.product(*[transforms] * (depth - 1), ENCODERS):
        encoded = FAKE_AWS_ACCESS_KEY.encode()
        for name in (*inner, outer):
            encoded = transforms[name](encoded)
        spans = [span[:3] for span in scan("año 😀 ".encode() + encoded + b" end")]
        assert ("access", 6, 6 + len(encoded)) in spans, (*inner, outer)


def test_spans_report_decoding_path_and_cover_only_the_secret():
    text = f"see ?q={quote('a b ' + PASSWORD_ASSIGNMENT + ' c')}&then={FAKE_AWS_ACCESS_KEY}"
    matches = [(kind, text[start:end], path) for kind, start, end, path in scan(text)]
    assert matches == [
        ("assign", "made-up", "url"),
        ("access", FAKE_AWS_ACCESS_KEY, ""),
    ]
    assert scan(quote_plus('token = "made+up"')) == [("assign", 13, 22, "url")]

    encoded = base64.encodebytes(f"{'é ' * 60}{HEX_TOKEN} {'. ' * 60}".encode())
    [(kind, start, end, path)] = scan(encoded)
    assert (kind, path) == ("hex", "base64")
    assert base64.b64decode(encoded[start:end]).decode() == f"{HEX_TOKEN} "
    nested_payload = ENCODERS["url"](
        base64.b64encode(gzip.compress(PASSWORD_ASSIGNMENT.encode("utf-16")))
    )
    assert [span[3] for span in scan(nested_payload)] == ["url>base64>gzip>utf16"]


@pytest.mark.parametrize("prefix", ["x/", "to/", "key-", "blob_"])
def test_detects_base64_after_prefix_of_base64_characters(prefix):
    encoded = base64.b64encode(FAKE_AWS_ACCESS_KEY.encode()).decode()
    assert scan(prefix + encoded) == [
        ("access", len(prefix), len(prefix + encoded), "base64")
    ]


def encode_with_line_wrapping(data: bytes, width: int, line_break: str) -> str:
    encoded = base64.b64encode(data + b" " * (-len(data) % 3)).decode()
    return line_break.join(
        encoded[offset : offset + width] for offset in range(0, len(encoded), width)
    )


@pytest.mark.parametrize("line_break", ["\n", "\n    ", " \r\n\t", "\n\n  "])
@pytest.mark.parametrize("width", [1, 7, 16, 40, 76])
def test_decodes_wrapped_base64_at_any_width_and_indentation(width, line_break):
    block = encode_with_line_wrapping(build_large_archive(None), width, line_break)
    text = f"data: |\n    {block}\nnext: value"
    assert scan(text) == [("access", 12, 12 + len(block), "base64>gzip")]

    for padding in range(60):
        text = encode_with_line_wrapping(
            f"{'.' * padding}{HEX_TOKEN * 3} end".encode(), width, line_break
        )
        [(kind, start, end, path)] = scan(text)
        assert (kind, path) == ("hex", "base64")
        decoded_span = base64.b64decode(text[start:end]).decode()
        assert re.fullmatch(f".?.?{HEX_TOKEN * 3}.?.?", decoded_span)


def test_consecutive_base64_lines_are_also_decoded_individually():
    lines = [
        base64.b64encode(value) for value in (b"password=madeup", b"token: invented")
    ]
    assert ("assign", 31, 43, "base64") in scan(b"\n  ".join(lines))
    spans = scan(b"\n".join([ENCODERS["urlsafe"](FAKE_AWS_ACCESS_KEY.encode())] * 2))
    assert {("access", 0, 27, "base64"), ("access", 28, 55, "base64")} <= set(spans)


def test_archive_decoded_as_block_and_per_line_stays_within_expansion_limit(
    monkeypatch,
):
    monkeypatch.setattr(secret_scan, "MIN_ALLOWANCE", 0)
    archive = base64.encodebytes(
        gzip.compress(b" " * 2**21 + FAKE_AWS_ACCESS_KEY.encode())
    )
    assert [span[0] for span in scan(b"encoding: base64\n\n" + archive)] == ["access"]


def test_nesting_depth_is_unlimited():
    payload = FAKE_AWS_ACCESS_KEY.encode()
    for _ in range(600):
        payload = gzip.compress(payload)
    assert {span[0] for span in scan(base64.b64encode(payload))} == {"access"}
    escaped = "%" + "25" * 100_000 + "41" + FAKE_AWS_ACCESS_KEY[1:]
    assert scan(escaped) == [("access", 0, 200_022, "url"), ("hex", 1, 200_003, "")]


def test_benign_and_malformed_encodings_produce_no_spans():
    # The streams are corrupted on purpose.
    headers = [compress(b"nothing here")[:12] for compress in COMPRESSORS.values()]
    corrupted = [base64.b64encode(header + b"\xff" * 40) for header in headers]
    edge_cases = [
        b"100% \\u12 \\U99999999 &#9999999; &nope; \\ud800 x^2",
        b"\xff",
        b"z" * 100_001,
    ]
    assert (
        scan(
            b" ".join(
                [*corrupted, *edge_cases, base64.b64encode(b"an ordinary sentence")]
            )
        )
        == []
    )


def test_truncated_stream_is_scanned_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(layers, "WINDOW_BYTES", 100)
    monkeypatch.setattr(layers, "OVERLAP_BYTES", 30)
    for padding in range(60, 200, 7):
        stream = gzip.compress(
            f"{' ' * padding}{FAKE_AWS_ACCESS_KEY}{' ' * 50}".encode()
        )
        assert {span[0] for span in scan(base64.b64encode(stream[:-6]))} == {"access"}


def build_large_archive(encoding: str | None) -> bytes:
    """Gzip a few kilobytes ending in a secret; the result can only be decoded from the start."""
    filler = bytes(random.Random(0).choices(b"ghijklmnopqrstuvwxyz .", k=3000))
    compressed = gzip.compress(filler + f" {FAKE_AWS_ACCESS_KEY}".encode())
    return ENCODERS[encoding](compressed) if encoding else compressed


@pytest.mark.parametrize("encoding", [None, "base64", "wrapped", "indented", "url"])
def test_archive_spanning_window_boundary_is_fully_scanned(monkeypatch, encoding):
    monkeypatch.setattr(layers, "WINDOW_BYTES", 8000)
    monkeypatch.setattr(layers, "OVERLAP_BYTES", 100)
    for word_count in range(1200, 1700, 50):
        stream = gzip.compress(
            b"word " * word_count + build_large_archive(encoding) + b" word" * 100
        )
        text = base64.b64encode(stream)
        assert [span[:3] for span in scan(text)] == [("access", 0, len(text))]


@pytest.mark.parametrize("encoding", [None, "base64", "indented"])
def test_archive_larger_than_window_marks_scan_incomplete(monkeypatch, encoding):
    monkeypatch.setattr(layers, "WINDOW_BYTES", 1000)
    monkeypatch.setattr(layers, "OVERLAP_BYTES", 100)
    stream = gzip.compress(
        build_large_archive(encoding)
        + b" word" * 200
        + f" {PASSWORD_ASSIGNMENT}".encode()
    )
    spans, complete = secret_scan._scan(
        base64.b64encode(stream), secret_scan.RULES, 1100
    )
    assert not complete and [span[0] for span in spans] == ["assign"]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    def yield_identity_layer(text: str):
        yield layers.DecodedLayer(text, "gzip", lambda start, end: (0, len(text)))

    monkeypatch.setattr(secret_scan, "inner_layers", yield_identity_layer)
    assert scan(FAKE_AWS_ACCESS_KEY) == [("access", 0, 20, "")]


def test_decompression_bomb_marks_scan_incomplete_and_keeps_plaintext_spans(
    monkeypatch,
):
    monkeypatch.setattr(secret_scan, "MIN_ALLOWANCE", 0)
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 2**21)))
    spans, complete = secret_scan._scan(
        bomb + f" {FAKE_AWS_ACCESS_KEY}".encode(), secret_scan.RULES, 1100
    )
    assert not complete and [span[0] for span in spans] == ["access"]
