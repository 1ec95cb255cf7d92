import random
from collections import Counter

import pytest

from tenderlens.llm import pages, queries
from tenderlens.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate_lines
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, host string, text string"


def compute_reference_result(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip()

    split_pages = [
        (page_id, host, (text or "").split("\n")) for page_id, host, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, lines in split_pages
        for line in set(map(normalize_line, lines))
    )
    boilerplate_lines = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if host
        and line
        and count >= min_pages
        and count / pages_per_host[host] > max_ratio
    }
    result = Counter()
    for page_id, host, lines in split_pages:
        retained_lines = [
            line
            for line in lines
            if (host, normalize_line(line)) not in boilerplate_lines
        ]
        non_blank_count = sum(map(bool, map(normalize_line, lines)))
        result[
            page_id,
            host,
            "\n".join(retained_lines),
            non_blank_count,
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_ratio_counts_pages_per_host(spark):
    rows = [
        (n, "large", "menu\nhalf" if n < 4 else "twice\ntwice" * (n < 7))
        for n in range(8)
    ]
    rows += [(n, "small", f" menu\r\n\nown {n}\nmenu") for n in (8, 9)] + [
        (10, "single", "menu")
    ]
    cleaned = collect_sorted_rows(
        drop_boilerplate_lines(create_df(spark, PAGES_SCHEMA, rows), 0.5, 2)
    )
    assert [row[2] for row in cleaned[:8]] == [text for _, _, text in rows[:8]]
    assert [row[2:] for row in cleaned[8:10]] == [("\nown 8", 3, 2), ("\nown 9", 3, 2)]
    assert cleaned[10] == (10, "single", "menu", 1, 0)


@pytest.mark.parametrize(("host_pages", "dropped"), [(1, 0), (2, 2), (99, 2), (100, 0)])
def test_drops_line_on_two_pages_when_above_max_ratio(spark, host_pages, dropped):
    rows = [(n, "site", f"own {n}" + "\nfooter" * (n < 2)) for n in range(host_pages)]
    cleaned = collect_sorted_rows(
        drop_boilerplate_lines(create_df(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert cleaned == [(n, f"own {n}" if n < dropped else text) for n, _, text in rows]


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["", " ", "é", " é\t", "É", "x" * 50_000, *map(str, range(40))]
    weights = [1 / n for n in range(1, len(lines) + 1)]
    texts = ["\n".join(rng.choices(lines, weights, k=6)) for _ in range(120)]
    rows = [
        (n, rng.choice(["hot", "hot", None, f"h{n % 9}"]), texts[n]) for n in range(120)
    ]
    rows += [
        *rows[:5],
        (None, "hot", None),
        (200, "hot", "\n".join(map(str, range(200_000)))),
    ]
    cleaned_df = drop_boilerplate_lines(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), 0.2, 2
    )
    assert Counter(collect_sorted_rows(cleaned_df)) == compute_reference_result(
        rows, 0.2, 2
    )


def test_empty_input_returns_no_pages(spark):
    assert (
        collect_sorted_rows(drop_boilerplate_lines(create_df(spark, PAGES_SCHEMA, [])))
        == []
    )


def test_sample_pages_match_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    raw_pages = collect_sorted_rows(
        queries.read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    rows = [
        (n, url.split("/")[2], pages._extract_visible_text(html.encode()))
        for n, url, html in raw_pages
    ]
    cleaned = collect_sorted_rows(queries.pages_without_boilerplate(spark, data_dir))
    assert Counter(cleaned) == compute_reference_result(rows, MAX_RATIO, MIN_PAGES)
    assert any(row[-1] for row in cleaned)


def test_extracts_url_host(spark):
    expected_hosts = {
        "HTTP://user@WWW.Example.org.:80/a b?c=//d": "www.example.org",
        "https://example.org?to=x@y": "example.org",
        "//[::1]:8/": "[::1]",
        "file:///x": None,
        "no address": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_hosts])
    assert (
        dict(
            collect_sorted_rows(
                urls_df.select("url", pages.extract_url_host(urls_df.url))
            )
        )
        == expected_hosts
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>t</title><P>a <b>b</b>c<br>d&amp;e &#233;</p>", "a bc\nd&e é"),
        ('<script>var t="</p>x";</SCRIPT><!-- <p>y -->z', "z"),
        ("<a title='1 > 0' href=x>link</a> 1 < 2 &nonsense;", "link 1 < 2 &nonsense;"),
        ("shown<!-- never closed", "shown"),
        ("shown" + "<a " * 200_000, "shown"),
        ("", ""),
    ],
    ids=["blocks", "hidden", "attributes", "open comment", "open tags", "empty"],
)
def test_extracts_visible_text(page, text):
    assert pages._extract_visible_text(page.encode()) == text
