"""Decode one layer of encoding in a text and map decoded offsets back to the original.

Decoded bytes are read as Latin-1, one character per byte. This preserves ASCII and lets any
layer contain a compressed stream, regardless of the outer encoding.
"""

import binascii
import bz2
import lzma
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from html.entities import html5

import zstandard

Span = tuple[int, int]

# Streams are decompressed in overlapping windows.
WINDOW_BYTES = 2**24
OVERLAP_BYTES = 2**16

# URL escapes, backslash escapes and character references. A repeatedly escaped "%" or "&" is
# matched together with the escape it starts, so the whole chain decodes in one layer. "+" is a
# form-encoded space only next to an escaped ":" or "="; elsewhere it may be part of a key.
_ESCAPE = re.compile(
    r"%(?:25)*(?:([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4}))"
    r"|(?P<blank>\+)(?:(?=%3[ADad])|(?<=%3[ADad]\+))"
    r"|\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|u\{([0-9A-Fa-f]{1,6})\}"
    r"""|(?P<simple>["'/\\nrt]))"""
    r"|&(?:amp;)*(?:#[xX]0*([0-9A-Fa-f]{1,6})|#0*(?P<decimal>[0-9]{1,7})|(?P<name>\w{2,32}));"
)
_ESCAPE_REPLACEMENTS = {"n": "\n", "r": "\r", "t": "\t", "+": " "}

# Standard or URL-safe base64 of at least 12 bytes. Lines of 60 or more characters may wrap.
_BASE64 = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{60,}+\r?\n)*[\w+/-]++={0,2}", re.ASCII
)
# Base64 lines of any width, allowing whitespace around line breaks.
_BASE64_BLOCK = re.compile(
    r"(?<![\w+/-])(?:[\w+/-]++(?:[ \t]*+[\r\n]\s*+[\w+/-]++)++|[\w+/-]{16,}+)={0,2}",
    re.ASCII,
)
_STANDARD_ALPHABET = str.maketrans("-_", "+/")
_BASE64_LINE = re.compile(r"[^\s=]+")

# Magic bytes for gzip, zlib, bzip2, xz and Zstandard. The lookahead excludes "x^" in plain text.
_COMPRESSION_MAGIC = re.compile(
    r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda](?=[\t-~]{0,16}[^\t-~])"
    r"|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd"
)
_PRINTABLE_RUN = re.compile("[ -~]{12}")
_UTF16 = re.compile("(?:[\t-~]\x00){11,}[\t-~]")
_INPUT_CHUNK_SIZE = 512


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text, its original ``encoding``, and a mapping from its spans to the parent text.

    ``severed`` means the layer may end partway through an encoded value that no other layer
    contains in full. ``fragment`` means it holds some lines of a wrapped value that another layer
    does contain in full. ``joined`` means it decodes as one value the lines that other layers
    decode separately.
    """

    text: str
    encoding: str
    to_parent: Callable[[int, int], Span]
    severed: bool = False
    fragment: bool = False
    joined: bool = False


def inner_layers(text: str) -> Iterator[DecodedLayer]:
    """Lazily yield every layer produced by applying one decoding step to ``text``."""
    text = yield from _decode_compressed_streams(text)
    yield from _decode_escapes(text)
    for block in _BASE64_BLOCK.finditer(text):
        yield from _decode_base64_block(block)
    if "\x00" in text:
        yield from map(_decode_utf16, _UTF16.finditer(text))


class _OffsetMap:
    """Maps offsets back to the original text after replacements or deletions."""

    def __init__(self):
        self._inner = array("q", [0])
        self._outer = array("q", [0])

    def note(self, inner_offset: int, outer_offset: int) -> None:
        self._inner.append(inner_offset)
        self._outer.append(outer_offset)

    def outer(self, offset: int) -> int:
        idx = bisect_right(self._inner, offset) - 1
        return self._outer[idx] + offset - self._inner[idx]


def _decode_escapes(text: str) -> Iterator[DecodedLayer]:
    """Unescape the whole text as one layer, since a secret may be only partially escaped."""
    offset_map, num_removed, encodings = _OffsetMap(), 0, set()

    def replace_escape(escape: re.Match) -> str:
        nonlocal num_removed
        character = _unescape_character(escape)
        if len(character) != 1:
            return escape[0]
        num_removed += len(escape[0]) - 1
        offset_map.note(escape.end() - num_removed, escape.end())
        encodings.add("url" if escape[0][0] in "%+" else "unicode")
        return character

    unescaped = (
        _ESCAPE.sub(replace_escape, text)
        if any(map(text.__contains__, "%\\&"))
        else text
    )
    if num_removed:
        encoding = "+".join(sorted(encodings))
        yield DecodedLayer(
            unescaped, encoding, lambda *span: tuple(map(offset_map.outer, span))
        )


def _unescape_character(escape: re.Match) -> str:
    value = escape[escape.lastindex]
    if escape.lastgroup in ("simple", "blank"):
        return _ESCAPE_REPLACEMENTS.get(value, value)
    if escape.lastgroup == "name":
        return html5.get(f"{value};", "")
    code_point = int(value, 10 if escape.lastgroup == "decimal" else 16)
    return chr(code_point) if code_point < 0x110000 else ""


def _decode_base64_block(block: re.Match) -> Iterator[DecodedLayer]:
    """Decode lines both separately and joined, since they may be one wrapped value or several."""
    is_joined = not _BASE64.fullmatch(block[0])
    if is_joined:
        is_fragment = _is_line_wrapped(block[0])
        for run in _BASE64.finditer(block.string, *block.span()):
            yield from _decode_base64(run, fragment=is_fragment)
    yield from _decode_base64(block, joined=is_joined)


def _is_line_wrapped(block: str) -> bool:
    """Check for equal-width lines (the last may be shorter) with a total length divisible by 4."""
    *widths, last_width = map(len, block.split())
    return (
        len(set(widths)) == 1
        and last_width <= widths[0]
        and (sum(widths) + last_width) % 4 == 0
    )


def _decode_base64(run: re.Match, **flags: bool) -> Iterator[DecodedLayer]:
    """Try all four base64 alignments, since the match may start with unrelated text."""
    encoded = "".join(_BASE64_LINE.findall(run[0])).translate(_STANDARD_ALPHABET)
    for alignment in range(min(4, len(encoded) - 15)):
        end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
        decoded = binascii.a2b_base64(encoded[alignment:end] + "==").decode("latin-1")
        if (
            _PRINTABLE_RUN.search(decoded)
            or _COMPRESSION_MAGIC.search(decoded)
            or _UTF16.search(decoded)
        ):
            yield DecodedLayer(
                decoded, "base64", _build_base64_span_mapper(run, alignment), **flags
            )


def _build_base64_span_mapper(
    run: re.Match, alignment: int
) -> Callable[[int, int], Span]:
    """Return a function that maps a decoded span to the four-character groups that encode it."""
    offset_map, encoded_len = _OffsetMap(), 0
    for line in _BASE64_LINE.finditer(run.string, *run.span()):
        offset_map.note(encoded_len, line.start())
        encoded_len += len(line[0])

    def to_parent(start: int, end: int) -> Span:
        lo = alignment + start // 3 * 4
        hi = alignment + (end + 2) // 3 * 4
        return offset_map.outer(lo), (
            run.end() if hi >= encoded_len else offset_map.outer(hi - 1) + 1
        )

    return to_parent


def _decode_utf16(run: re.Match) -> DecodedLayer:
    offset = run.start()
    return DecodedLayer(
        run[0][::2],
        "utf16",
        lambda start, end: (offset + 2 * start, offset + 2 * end - 1),
    )


def _decode_compressed_streams(text: str) -> Generator[DecodedLayer, None, str]:
    """Yield decompressed layers, then return the text with complete streams masked by spaces.

    Masking keeps compressed bytes from being mistaken for escape sequences.
    """
    parts, prev_end, position = [], 0, 0
    while magic := _COMPRESSION_MAGIC.search(text, position):
        position = magic.start() + 1
        if end := (yield from _decompress_stream(text, magic.start())):
            parts += [text[prev_end : magic.start()], " " * (end - magic.start())]
            prev_end = position = end
    return "".join([*parts, text[prev_end:]])


def _decompress_stream(
    text: str, start: int
) -> Generator[DecodedLayer, None, int | None]:
    """Yield decompressed windows until EOF or the first error; return the end offset if reached.

    Every span in a window maps to the entire compressed stream. A multi-window stream is assumed
    to extend to the end of the text, since its end is unknown when the first window is scanned.
    """
    encoding, decompressor = _create_decompressor(text[start])
    window, overlap, end = bytearray(), 0, start
    while end < len(text) and not decompressor.eof:
        chunk = text[end : end + (16 if encoding == "bzip2" else _INPUT_CHUNK_SIZE)]
        try:
            window += decompressor.decompress(chunk.encode("latin-1", "replace"))
        except (OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
            break
        end += len(chunk) - len(decompressor.unused_data)
        while len(window) > WINDOW_BYTES:
            content = window[:WINDOW_BYTES].decode("latin-1")
            restart_offset = _find_safe_restart_offset(content)
            yield _build_window_layer(
                content, encoding, (start, len(text)), severed=not restart_offset
            )
            overlap = WINDOW_BYTES - restart_offset if restart_offset else OVERLAP_BYTES
            del window[: WINDOW_BYTES - overlap]
    if len(window) > overlap:
        yield _build_window_layer(
            window.decode("latin-1"), encoding, (start, len(text) if overlap else end)
        )
    return end if decompressor.eof else None


def _find_safe_restart_offset(window: str) -> int:
    """Return where the next window can start without splitting an encoded value, or 0 if nowhere.

    Encoded text contains spaces only around base64 line breaks. A compressed stream can extend
    any distance past its magic bytes, so the next window must start no later than those.
    """
    magic = _COMPRESSION_MAGIC.search(window)
    masked = _BASE64_BLOCK.sub(lambda block: block[0].replace(" ", "\t"), window)
    last_space = max(masked.rfind(" ", 0, len(window) - OVERLAP_BYTES), 0)
    return min(last_space, magic.start()) if magic else last_space


def _build_window_layer(
    content: str, encoding: str, stream_span: Span, severed: bool = False
) -> DecodedLayer:
    return DecodedLayer(content, encoding, lambda start, end: stream_span, severed)


def _create_decompressor(first_byte: str):
    if first_byte == "B":
        return "bzip2", bz2.BZ2Decompressor()
    if first_byte == "\xfd":
        return "xz", lzma.LZMADecompressor(memlimit=2**27)
    if first_byte == "\x28":
        return "zstd", zstandard.ZstdDecompressor().decompressobj()
    return "gzip" if first_byte == "\x1f" else "zlib", zlib.decompressobj(
        32 + zlib.MAX_WBITS
    )
