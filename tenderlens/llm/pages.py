"""Extract URL hosts and visible text from raw web pages."""

import html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.llm.texts import apply_text_udf

# The HTML elements that start or end a line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br button caption dd details div dl dt fieldset "
    "figcaption figure footer form h[1-6] head header hr html li main nav ol option p pre "
    "section summary table td th tr ul"
).split()
# Every alternative also matches at end of input, so unclosed markup is scanned only once.
_TAG_END = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<unseen>script|style|template|title)(?![\w-]).*?(?:</(?P=unseen)\b[^>]*+>?|\Z)"
    rf"|/?(?:(?P<block>{'|'.join(_BLOCK_ELEMENTS)})(?![\w-])|[a-z!?]){_TAG_END})",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_CHARACTER_REFERENCE = re.compile(r"&#?\w{1,32};?", re.ASCII)
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"


def extract_url_host(url: Column) -> Column:
    """Return the lower-cased host without user info, port or trailing dot, or null if absent."""
    return F.nullif(
        F.lower(F.rtrim(F.regexp_extract(url, _HOST, 1), F.lit("."))), F.lit("")
    )


def extract_visible_text(page: Column) -> Column:
    """Return a page's visible text with whitespace collapsed, or an empty string for a null page.

    Both block elements and newlines in the HTML source end a line.
    """
    return apply_text_udf(_extract_visible_text, page, "string")


def _extract_visible_text(page: bytes) -> str:
    text = _MARKUP.sub(
        lambda tag: "\n" if tag["block"] else "", page.decode(errors="replace")
    )
    text = _CHARACTER_REFERENCE.sub(lambda reference: html.unescape(reference[0]), text)
    return "\n".join(
        " ".join(words) for line in text.split("\n") if (words := line.split())
    )
