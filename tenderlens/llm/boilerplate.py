"""Remove boilerplate lines that a site repeats on a large fraction of its pages.

Only line hashes are counted, deduplicated per page and partially aggregated within each task, so
even a heavily skewed host is spread across the cluster. A host's boilerplate list does not grow
with its page count: its size is bounded by the mean lines per page divided by ``max_ratio``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlens.llm.texts import to_arrow_binary, apply_text_udf
from tenderlens.operators.combine import lookup
from tenderlens.sources.scratch import materialize

# Lines that a site rotates evenly exceed this threshold only if there are fewer than 50 of them.
MAX_RATIO = 0.02
MIN_PAGES = 2

_CLEANED_PAGE_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


def find_site_boilerplate(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``host`` and ``line_hash`` where ``pages / host_pages`` exceeds ``max_ratio``.

    A line must also appear on at least ``min_pages`` pages, since on a small site every line
    exceeds the ratio.
    """
    hashes = apply_text_udf(_distinct_line_hashes, pages[text_col], "array<long>")
    # Append a null hash to each page to get the page count per host from the same aggregation.
    line_hash = F.explode(F.array_append(hashes, F.lit(None).cast("long"))).alias(
        "line_hash"
    )
    lines = pages.filter(pages[host_col].isNotNull()).select(
        pages[host_col].alias("host"), line_hash
    )
    counts = lines.groupBy("line_hash", "host").agg(F.count("*").alias("pages"))
    counts = materialize(counts.filter(F.col("pages") >= min_pages), "line-counts")
    host_totals = counts.filter(F.isnull("line_hash")).select(
        "host", F.col("pages").alias("host_pages")
    )
    line_stats = lookup(counts.dropna(subset="line_hash"), host_totals, "host")
    return line_stats.filter(F.col("pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    id_col: str = "page_id",
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Return ``page_id``, ``host``, cleaned ``text``, ``n_lines`` and ``n_dropped`` for each row.

    Lines of any length are compared in full after trimming whitespace, and every occurrence of a
    boilerplate line on its host is removed. The remaining lines keep their order. Blank lines are
    kept but not counted, and a line exactly at ``max_ratio`` is kept. Null text is treated as
    empty, and no lines are removed from pages with a null host. Every row counts as a page,
    including duplicates and rows with a null ID. Empty input returns no rows, and other columns
    are ignored.
    """
    pages = pages.select(pages[id_col], pages[host_col], pages[text_col])
    pages = pages.toDF("page_id", "host", "text")
    hashes_by_host = find_site_boilerplate(pages, max_ratio, min_pages).groupBy("host")
    hashes_by_host = materialize(
        hashes_by_host.agg(F.collect_list("line_hash").alias("boilerplate")),
        "boilerplate",
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def clean_pages(texts: pa.Array, hash_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), hash_lists)
        return pa.array(
            [_remove_boilerplate(text, hashes.as_py() or []) for text, hashes in rows],
            _CLEANED_PAGE_TYPE,
        )

    cleaned = clean_pages(to_arrow_binary(F.col("text")), "boilerplate").alias(
        "cleaned"
    )
    joined_df = lookup(pages, hashes_by_host, "host")
    return joined_df.select("page_id", "host", cleaned).select(
        "page_id", "host", "cleaned.*"
    )


def _hash_line(line: bytes) -> int | None:
    content = line.strip()
    return xxh64_intdigest(content) >> 1 if content else None


def _distinct_line_hashes(text: bytes) -> list[int]:
    return list(set(map(_hash_line, text.split(b"\n"))) - {None})


def _remove_boilerplate(text: bytes, boilerplate: list[int]) -> tuple[str, int, int]:
    lines = text.split(b"\n")
    boilerplate_hashes = set(boilerplate)
    hashes = list(map(_hash_line, lines))
    retained_lines = [
        line
        for line, line_hash in zip(lines, hashes)
        if line_hash not in boilerplate_hashes
    ]
    n_nonblank = len(hashes) - hashes.count(None)
    return (
        b"\n".join(retained_lines).decode(errors="replace"),
        n_nonblank,
        len(lines) - len(retained_lines),
    )
