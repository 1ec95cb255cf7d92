"""Test operators against brute-force references, with thresholds lowered to cover every path."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tenderlens.operators import graph
from tenderlens.operators.combine import lookup, salt_table, salted_lookup
from tenderlens.operators.dedupe import keep_first, keep_max_by
from tenderlens.operators.graph import connected_components, find_nearest_sources
from tenderlens.operators.intervals import join_covering_periods
from tenderlens.operators.overlap import find_co_occurring_pairs
from tenderlens.operators.ranking import add_global_row_number, add_group_row_number
from tenderlens.operators.similarity import join_within_one_edit
from tests.support import get_final_plan, create_df, settings, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_skewed_df(spark, num_rows=60_000):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, num_rows, 1, 8).withColumns(
        {"key": key, "load": F.md5(F.hex("id"))}
    )


def test_lookup_allows_aqe_skew_join_against_aggregated_table(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        df = create_skewed_df(spark)
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.agg(F.sum("count"), F.max("load"))
        )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "a string, b int", [("x", None), ("x", 1)])
    lookup_df = create_df(spark, "a string, b int, found boolean", [("x", None, True)])
    assert collect_sorted_rows(lookup(df, lookup_df, "a", "b"), "b", "found") == [
        (None, None),
        (1, None),
    ]
    null_safe_df = lookup(df, lookup_df, "a", "b", match_nulls=True)
    assert collect_sorted_rows(null_safe_df, "b", "found") == [(None, True), (1, None)]


def test_salted_lookup_distributes_hot_key_and_preserves_rows(spark):
    lookup_df = create_df(
        spark, "key string, found boolean", [("hot", True), ("1", True)]
    )
    salted_df = salt_table(lookup_df, "key", 8).persist()
    salted_df.count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup(
            create_skewed_df(spark, 300), salted_df, "key", 8, F.col("id")
        )
        rows = collect_sorted_rows(
            joined_df.select("key", "found", F.spark_partition_id())
        )
        assert (
            get_final_plan(joined_df)
            .partition("InMemoryTableScan")[0]
            .count("Exchange")
            == 1
        )
    salted_df.unpersist()
    assert Counter(found for _, found, _ in rows) == {True: 101, None: 199}
    assert len({partition_id for key, _, partition_id in rows if key == "hot"}) > 1


def test_keep_max_by_is_partition_independent_and_aggregates_before_shuffle(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, "é"),
        ("a", None, "z"),
        (None, 0, None),
        (None, None, "y"),
    ]
    for num_partitions in (1, 3):
        df = spark.range(0, 3, 1, num_partitions).select(
            F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
        )
        deduped_df = keep_max_by(
            df.toDF("key", "first", "second"), ["key"], ["first", "second"]
        )
        assert collect_sorted_rows(deduped_df) == [(None, 0, None), ("a", 1, "é")]
    assert "partial_max" in get_final_plan(deduped_df)


def test_keep_first_limits_rows_before_shuffle(spark):
    top_n_df = keep_first(create_skewed_df(spark, 30), ["key"], [F.desc("id")], count=2)
    assert "row_number(), 2, Partial" in get_final_plan(top_n_df)
    assert collect_sorted_rows(top_n_df.filter("key = 'hot'"), "id") == [(24,), (27,)]


def test_global_row_number_is_consecutive_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(
            spark.range(500).repartition(5), [F.desc("id")]
        )
        assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [(n, 500 - n) for n in range(500)]


@pytest.mark.parametrize("max_window_rows", [20, 1000])
def test_group_row_number_is_consistent_for_skewed_and_small_groups(
    spark, max_window_rows
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 20)]), rng.randrange(4))
        for n in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    expected = {
        (key, position, value, min(values))
        for key, values in values_by_key.items()
        for position, value in enumerate(sorted(values), 1)
    }
    df = create_df(spark, "key string, value int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        aggregations = {"least": F.min("value")}
        numbered_df = add_group_row_number(
            df, ["key"], [F.asc("value")], aggregations, max_window_rows
        )
    assert Counter(
        collect_sorted_rows(numbered_df, "key", "position", "value", "least")
    ) == Counter(expected)


def test_join_covering_periods_matches_brute_force(spark):
    rng = random.Random(2)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(12)] + [None]
    periods = {
        (rng.choice(["a", "b", None]), *rng.choices(days, k=2)) for _ in range(25)
    }
    points = list(itertools.product(["a", "b", "c", None], days))
    expected = []
    for key, day in points:
        start_dates = [
            start
            for period_key, start, end in periods
            if key
            and day
            and start
            and period_key == key
            and start <= day <= (end or date.max)
        ]
        if start_dates:
            expected.append((key, day, len(start_dates), min(start_dates)))
    joined_df = join_covering_periods(
        create_df(spark, "key string, day date", points),
        create_df(spark, "key string, first_day date, last_day date", list(periods)),
        "key",
        "day",
    )
    assert collect_sorted_rows(joined_df, "key", "day", "periods", "since") == sorted(
        expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_join_within_one_edit_finds_all_pairs(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("AÑ", repeat=length)
    ]
    texts += ["XY" * 150, "XY" * 149 + "XZ"]
    df = create_df(spark, "a string", [(text,) for text in [*texts, None]])
    pairs = [(a, b, edit_distance(a, b)) for a in texts for b in texts]
    matches_df = join_within_one_edit(df, df.toDF("b"), "a", "b")
    assert collect_sorted_rows(matches_df, "a", "b", "distance") == sorted(
        pair for pair in pairs if pair[2] <= 1
    )


def test_join_within_one_edit_scales_to_long_strings(spark):
    """Generating every single-character deletion variant would shuffle 160 GB."""
    text = "".join(random.Random(5).choices("ABCÑ", k=200_000))
    candidates = [
        (1, text[:70_000] + text[70_001:]),
        (2, f"X{text[1:-1]}X"),
        (3, text[:-1] + "X"),
    ]
    matches_df = join_within_one_edit(
        create_df(spark, "a string", [(text,)]),
        create_df(spark, "n int, b string", candidates),
        "a",
        "b",
    )
    assert collect_sorted_rows(matches_df, "n", "distance") == [(1, 1), (3, 1)]


@pytest.mark.parametrize(("at_least", "block_members"), [(2, 1000), (3, 4)])
def test_find_co_occurring_pairs_matches_brute_force(spark, at_least, block_members):
    rng = random.Random(3)
    flags = {
        (f"g{group}", f"m{member}"): rng.random() < 0.3
        for group in range(25)
        for member in rng.sample(range(30), rng.choice([1, 2, 5, 5, 12, 28]))
    }
    expected = []
    for a, b in itertools.combinations(sorted({member for _, member in flags}), 2):
        shared_groups = [
            group for group, member in flags if member == a and (group, b) in flags
        ]
        if len(shared_groups) >= at_least:
            expected.append(
                (
                    a,
                    b,
                    len(shared_groups),
                    *(sum(flags[g, m] for g in shared_groups) for m in (a, b)),
                )
            )
    rows = [(*membership, marked) for membership, marked in flags.items()]
    memberships_df = create_df(
        spark, "group string, member string, marked boolean", rows
    )
    assert (
        collect_sorted_rows(
            find_co_occurring_pairs(memberships_df, at_least, block_members)
        )
        == expected
    )


def test_find_co_occurring_pairs_avoids_pair_explosion_in_large_group(spark):
    """Enumerating all pairs in the largest group would produce five billion rows."""
    pair_id = F.expr("id div 2").cast("string")
    groups = F.array(
        F.lit("crowd"), F.concat(F.lit("a"), pair_id), F.concat(F.lit("b"), pair_id)
    )
    memberships_df = spark.range(100_000).select(
        F.explode(groups).alias("group"),
        F.col("id").alias("member"),
        F.lit(False).alias("marked"),
    )
    assert collect_sorted_rows(
        find_co_occurring_pairs(memberships_df, 3).groupBy("shared").count()
    ) == [(3, 50_000)]


@pytest.fixture(scope="module")
def links():
    """Return edges for a long branched chain, a star, a cycle, a self-loop and a random graph."""
    rng = random.Random(4)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(90)]
    chain_edges += [(f"c{n}", f"s{n}") for n in range(0, 90, 4)]
    star_edges = [("hub", f"h{n}") for n in range(60)] + [("hub", "c70")]
    cycle_edges = [(f"r{n}", f"r{(n + 1) % 12}") for n in range(12)]
    random_edges = [(str(rng.randrange(50)), str(rng.randrange(50))) for _ in range(45)]
    return (
        chain_edges
        + star_edges
        + cycle_edges
        + random_edges
        + [("alone", "alone")]
        + cycle_edges
    )


def compute_shortest_distances(edges, source):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        unvisited = [
            neighbour for neighbour in neighbours[node] if neighbour not in distances
        ]
        distances |= dict.fromkeys(unvisited, distances[node] + 1)
        queue += unvisited
    return distances


def test_connected_components(spark, links):
    expected = {}
    for node in {node for edge in links for node in edge}:
        if node not in expected:
            members = compute_shortest_distances(links, node)
            expected |= dict.fromkeys(members, (min(members), len(members)))
    components_df = connected_components(
        create_df(spark, "node string, neighbour string", links)
    )
    assert collect_sorted_rows(components_df, "node", "component", "size") == sorted(
        (node, *component) for node, component in expected.items()
    )


def test_find_nearest_sources_traverses_long_chains(spark, links):
    sources = ["c0", "c10", "r0", "r6", "7", "12", "alone", "unlinked"]
    nodes = {node for edge in links for node in edge}
    candidates_by_node = defaultdict(list)
    for source in nodes.intersection(sources):
        for node, hops in compute_shortest_distances(links, source).items():
            candidates_by_node[node].append((hops, source))
    nearest_df = find_nearest_sources(
        create_df(spark, "node string, neighbour string", links),
        create_df(spark, "node string", [(source,) for source in sources]),
        plain_levels=2,
    )
    assert collect_sorted_rows(nearest_df, "node", "hops", "source") == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_find_nearest_sources_converges_quickly_on_deep_tree_and_disjoint_cycle(
    spark, monkeypatch
):
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(499)]
    leaf_edges = [(f"c{n}", f"l{n}.{leaf}") for n in range(500) for leaf in range(7)]
    extension_edges = [(leaf, f"{leaf}.end") for _, leaf in leaf_edges[700:1400]]
    edges = (
        chain_edges
        + leaf_edges
        + extension_edges
        + [(f"r{n}", f"r{(n + 1) % 6}") for n in range(6)]
    )
    calls, original_bypassed = [], graph._bypassed
    monkeypatch.setattr(
        graph, "_bypassed", lambda *args: calls.append(1) or original_bypassed(*args)
    )
    nearest_df = find_nearest_sources(
        create_df(spark, "node string, neighbour string", edges),
        create_df(spark, "node string", [("c0",)]),
    )
    assert dict(
        collect_sorted_rows(nearest_df, "node", "hops")
    ) == compute_shortest_distances(edges, "c0")
    assert 0 < len(calls) <= 20
