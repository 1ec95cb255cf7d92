"""Credential detection in text, including inside nested encodings.

A worklist decodes URL and Unicode escapes, base64 and compressed streams, to any depth, until no
new layers appear. Every layer is scanned with the same rules, and matches are mapped back to code
point offsets in the source text. A layer already seen for the same source span is not expanded
again, which breaks cycles such as an archive that contains itself.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from xxhash import xxh3_128_intdigest

from tenderlens.llm.layers import DecodedLayer, Span, inner_layers
from tenderlens.llm.texts import apply_text_udf

# Decoded characters allowed per input character; exceeds deflate's maximum compression ratio.
MAX_EXPANSION = 1100
MIN_ALLOWANCE = 2**24

_SPAN_TYPE = "struct<kind string, start long, end long, layers string>"
SCAN_TYPE = f"spans array<{_SPAN_TYPE}>, complete boolean"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` as a secret if it is at least ``min_length`` long.

    Matches are leftmost and non-overlapping. The span covers only the secret, or the entire match
    if ``whole_match`` is set.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0
    whole_match: bool = False


RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        group=2,
        min_length=6,
    ),
    SecretRule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile("[0-9a-f]{24,}")),
)


def find_secrets(
    text: Column,
    rules: tuple[SecretRule, ...] = RULES,
    max_expansion: int = MAX_EXPANSION,
) -> Column:
    """Scan a text for secrets and return a struct of ``spans`` and a ``complete`` flag.

    A span has the secret's ``kind``, ``start``, exclusive ``end`` and encoding ``layers``
    (outermost first, empty for plaintext). For an assignment it covers only the value, unless the
    rule sets ``whole_match``.
    Spans are sorted by start, rule and end. A span found through several decoding paths is reported
    once, with the fewest layers. In fixed-width wrapped base64, a secret whose fragments also match
    on their own is likewise reported once.

    The source text is always scanned in full. Decoding is cut short, and ``complete`` is false, in
    two cases: a decompression bomb, whose output exceeds ``max_expansion`` times the text length
    plus 16 Mi characters, and a possible archive of over 16 MiB nested in another archive.
    A null text is treated as empty and has no spans. As in any projection, duplicate rows, empty
    tables and other columns pass through.
    """
    return apply_text_udf(
        partial(_scan, rules=rules, max_expansion=max_expansion), text, SCAN_TYPE
    )


def _scan(
    raw: bytes, rules: tuple[SecretRule, ...], max_expansion: int
) -> tuple[list[tuple], bool]:
    text = raw.decode(errors="replace")
    matches = {
        (start, rule_idx, end): ()
        for rule_idx, start, end in _find_matches(text, rules)
    }
    fragment_matches = {}
    # Joined layers get a separate budget; otherwise an archive decoded both ways would count twice.
    budgets = [MIN_ALLOWANCE + max_expansion * len(text)] * 2
    # `path` holds the open layers, outermost first. `worklist` holds the unvisited child layers of
    # the source text and of each open layer.
    path: list[DecodedLayer] = []
    worklist = [inner_layers(text)]
    seen = set()
    truncated = False
    while worklist and min(budgets) >= 0:
        layer = next(worklist[-1], None)
        if layer is None:
            del worklist[-1], path[-1:]
            continue
        path.append(layer)
        budgets[any(p.joined for p in path)] -= len(layer.text)
        truncated |= layer.severed
        content_hash = xxh3_128_intdigest(layer.text.encode(errors="surrogatepass"))
        layer_key = content_hash, _to_source_span(path, 0, len(layer.text))
        worklist.append(iter(()) if layer_key in seen else inner_layers(layer.text))
        if layer_key not in seen:
            seen.add(layer_key)
            _record_matches(
                path,
                rules,
                fragment_matches if any(p.fragment for p in path) else matches,
            )
    _add_uncovered_spans(fragment_matches, matches)
    spans = [
        (rules[rule_idx].kind, start, end, ">".join(matches[start, rule_idx, end]))
        for start, rule_idx, end in sorted(matches)
    ]
    return spans, not (worklist or truncated)


def _find_matches(
    text: str, rules: tuple[SecretRule, ...]
) -> Iterator[tuple[int, int, int]]:
    for rule_idx, rule in enumerate(rules):
        for match in rule.pattern.finditer(text):
            if len(match[rule.group]) >= rule.min_length:
                yield rule_idx, *match.span(0 if rule.whole_match else rule.group)


def _record_matches(
    path: list[DecodedLayer], rules: tuple[SecretRule, ...], matches: dict
) -> None:
    for rule_idx, *span in _find_matches(path[-1].text, rules):
        start, end = _to_source_span(path, *span)
        encodings = tuple(layer.encoding for layer in path)
        matches[start, rule_idx, end] = min(
            matches.get((start, rule_idx, end), encodings), encodings, key=len
        )


def _add_uncovered_spans(fragment_matches: dict, matches: dict) -> None:
    """Merge fragment spans into ``matches``, unless covered by a longer span of the same rule."""
    max_end_by_rule = {}
    for key in sorted(matches | fragment_matches, key=lambda key: (key[0], -key[2])):
        _, rule_idx, end = key
        if key in matches:
            max_end_by_rule[rule_idx] = max(max_end_by_rule.get(rule_idx, 0), end)
            matches[key] = min(
                matches[key], fragment_matches.get(key, matches[key]), key=len
            )
        elif end > max_end_by_rule.get(rule_idx, 0):
            matches[key] = fragment_matches[key]


def _to_source_span(path: list[DecodedLayer], start: int, end: int) -> Span:
    for layer in reversed(path):
        start, end = layer.to_parent(start, end)
    return start, end
