"""Tests for the DataFrame operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.operators import graph
from tallyhouse.operators.joins import left_join_all, salted_join, skew_join
from tallyhouse.operators.quantiles import (
    with_cumulative_weight,
    weighted_median,
    weighted_percentile,
)
from tallyhouse.operators.running import following, preceding, with_running_aggregates
from tallyhouse.operators.sets import diff_rows
from tallyhouse.operators.similarity import (
    find_similar_id_pairs,
    find_similar_text_pairs,
)
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.temporal import as_of_join, count_events_within
from tests.support import assert_same_rows, get_executed_plan, rows_per_task, settings

# AQE thresholds for splitting skewed partitions, scaled down for test data.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joined_with_aggregate(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select("id", key)
    totals = spark.range(900).groupBy((F.col("id") % 500).alias("key")).count()
    with settings(spark, AGGRESSIVE_SKEW_SETTINGS):
        baseline = df.join(totals, "key", how)
        result = skew_join(df, totals, "key", how)
        assert "skew=true" not in get_executed_plan(baseline)
        assert "skew=true" in get_executed_plan(result)
        assert_same_rows(result.collect(), baseline.select(result.columns).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_across_partitions(spark, how):
    key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 0 ELSE id % 999 END")
    df = spark.range(600_000, numPartitions=16).select(key.alias("key"))
    lookup = spark.range(900).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("value")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        salted = salted_join(df, lookup, "key", how)
        assert diff_rows(salted, df.join(lookup, "key", how)).isEmpty()
        sizes = [
            row["count"]
            for row in salted.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < 0.33 * sum(sizes)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(3), spark.range(3).select(F.col("id").cast("int")), "id")


def test_hot_keys_are_most_frequent_and_capped_at_partition_count(
    spark, small_hot_keys
):
    df = spark.createDataFrame(
        [(n or None,) for n in range(20) for _ in range(20 - n)], "k int"
    )
    hot_keys = find_hot_keys(df, ["k"])
    assert {row.k for row in df.filter(hot_keys.is_hot()).collect()} == {
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    }
    assert (
        df.filter(hot_keys.is_hot()).count() + df.filter(~hot_keys.is_hot()).count()
        == df.count()
    )
    assert find_hot_keys(df.distinct(), ["k"]) is None


def test_left_join_all_keeps_hot_key_missing_from_one_lookup(spark, small_hot_keys):
    df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), ("new", 3), (None, 4)], ["k", "n"]
    )
    hot_df = spark.createDataFrame(
        [("hot", x) for x in range(5)] + [(None, 9)], "k string, x int"
    )
    cold_df = spark.createDataFrame([("cold", 7), ("cold", 7)], "k string, y int")
    expected = [("hot", 1, x, None) for x in range(5)] + [("cold", 2, None, 7)] * 2
    expected += [("new", 3, None, None), (None, 4, None, None)]
    assert_same_rows(left_join_all(df, [hot_df, cold_df], "k").collect(), expected)


@pytest.mark.parametrize(("n_rows", "n_matches"), [(2_000, 8), (1, 50)])
def test_left_join_all_balances_partitions_by_output_size(spark, n_rows, n_matches):
    def make_single_key_df(count, column):
        return spark.range(count, numPartitions=1).selectExpr(
            "id DIV 9999 AS k", f"id {column}"
        )

    lookups = [make_single_key_df(n_matches, column) for column in "abcd"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = left_join_all(make_single_key_df(n_rows, "n"), lookups, "k")
        row_id = sum(
            F.col(column) * n_matches**power for power, column in enumerate("abcdn")
        )
        stats = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum(row_id))
            .collect()
        )
    _, sizes, checksums = zip(*stats)
    total = n_rows * n_matches**4
    assert (sum(sizes), sum(checksums)) == (total, total * (total - 1) // 2)
    assert max(sizes) < 1.5 * total / 8


def test_identical_name_pairs_are_balanced_across_tasks(spark):
    df = spark.range(3_000).selectExpr(
        "id", "id DIV 9999 AS block", "'ann lee' AS text"
    )
    sizes = rows_per_task(find_similar_id_pairs(df, ["block"]))
    assert sum(sizes) == 4_498_500 and max(sizes) < 1.5 * sum(sizes) / 8


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_accumulate_across_range_partitions(
    spark, small_hot_keys, keys
):
    rng = random.Random(0)
    groups = ["hot"] * 20 + [None] * 10 + [str(n) for n in range(30)]
    rows = [
        (rng.choice(groups), n, rng.choice([None, *range(-5, 6)])) for n in range(500)
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "k string, n int, v int"),
        keys,
        ["n"],
        before=preceding(F.sum, "v"),
        highest=preceding(F.max, "v"),
        lowest=following(F.min, "v"),
    )

    def compute_expected(key, position, value):
        group = [(n, v) for k, n, v in rows if v is not None and (k == key or not keys)]
        earlier = [v for n, v in group if n < position]
        later = [v for n, v in group if n > position]
        total = sum(earlier) if earlier else None
        return (
            key,
            position,
            value,
            total,
            max(earlier, default=None),
            min(later, default=None),
        )

    assert_same_rows(result.collect(), [compute_expected(*row) for row in rows])


def test_quantiles_are_exact(spark, small_hot_keys):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(30) for _ in range(size))
        for size in (1, 2, 20, 21, 100)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    histogram = spark.createDataFrame(rows, "g int, v int").groupBy("g", "v").count()
    result = with_cumulative_weight(histogram, ["g"], "v", "count").groupBy("g")
    expected = [
        (n, float(median(v)), v[-(-95 * n // 100) - 1]) for n, v in groups.items()
    ]
    assert_same_rows(
        result.agg(weighted_median("v"), weighted_percentile("v", 95)).collect(),
        expected,
    )


def make_timestamped_rows(seed):
    rng = random.Random(seed)
    timestamps = [None] + [
        datetime(2024, 3, 10) + timedelta(hours=hour) for hour in range(12)
    ]
    return [
        (rng.choice(["a", "a", "a", "b", None]), rng.choice(timestamps), n)
        for n in range(80)
    ]


def test_as_of_join_selects_latest_version_at_or_before_event(spark, small_hot_keys):
    events = make_timestamped_rows(1)
    versions = make_timestamped_rows(2)[:15]
    schema = "k string, t timestamp_ntz, n int"
    tables = [spark.createDataFrame(rows, schema) for rows in (events, versions)]
    result = as_of_join(*tables, "k", "t", "n", [])

    def get_version_as_of(key, ts):
        history = [(t or datetime.min, n) for k, t, n in versions if key and k == key]
        eligible = [
            version for version in history if version[0] <= (ts or datetime.min)
        ]
        return max(eligible)[1] if eligible else None

    expected = [(n, get_version_as_of(key, ts)) for key, ts, n in events]
    assert_same_rows(result.select("n", "version.n").collect(), expected)


def test_event_window_includes_start_and_excludes_end(spark, small_hot_keys):
    anchors = make_timestamped_rows(3)
    events = make_timestamped_rows(4)[:20]
    schema = "k string, t timestamp_ntz, n int"
    tables = [spark.createDataFrame(rows, schema) for rows in (anchors, events)]

    def aggregate_window(key, start):
        timestamps = [t for k, t, _ in events if key and k == key and t and start]
        in_window = [t for t in timestamps if start <= t < start + timedelta(hours=2)]
        return len(in_window), min(in_window, default=None)

    expected = [(*anchor, *aggregate_window(*anchor[:2])) for anchor in anchors]
    assert_same_rows(
        count_events_within(*tables, "k", "t", "n", 7200).collect(), expected
    )


def test_diff_rows_counts_duplicates_and_ignores_extra_columns(spark):
    actual = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "v string, other int"
    )
    expected = spark.createDataFrame([("a",), (None,)], "v string").union(
        spark.range(25_001).select(F.lit("b"))
    )
    result = Counter(map(tuple, diff_rows(actual, expected).collect()))
    assert result == {("extra", "a"): 1, ("missing", "b"): 25_001}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_similar_text_pairs_match_brute_force(spark):
    rng = random.Random(0)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = [{"".join(t) for n in range(6) for t in product("aé", repeat=n)}]
    blocks.append({f"test customer no. {rng.randrange(10**6)}" for _ in range(300)})
    for length, size in product((3, 9, 25), (12, 60, 250)):
        original = "".join(rng.choices("abé😀 ", k=length))
        blocks.append({apply_random_edits(original) for _ in range(size)})
    rows = [(block_id, text) for block_id, block in enumerate(blocks) for text in block]
    result = find_similar_text_pairs(
        spark.createDataFrame(rows, "block int, text string"), ["block"]
    )
    expected = [
        (block_id, a, b, distance)
        for block_id, block in enumerate(blocks)
        for a, b in combinations(sorted(block), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        [(n, *sorted([a, b]), e) for n, a, b, e in result.collect()], expected
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the scratch tables written by the graph operators (one or two per iteration)."""
    calls, original = [], session.scratch_folder
    monkeypatch.setattr(
        session, "scratch_folder", lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_connected_components_converges_quickly_on_long_chain(spark, writes):
    edges = (
        [(n, n + 1) for n in range(999)]
        + [(2000, n) for n in range(2001, 2300)]
        + [(7, 7)]
    )
    result = graph.connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [(n, 0, 1000) for n in range(1000)] + [
        (n, 2000, 300) for n in range(2000, 2300)
    ]
    assert_same_rows(result.collect(), expected)
    assert len(writes) < 40


def test_shortest_distances_converges_quickly_on_long_chains_and_cycles(spark, writes):
    def make_chain(prefix, n_nodes, n_hubs):
        endpoints = [
            (hub + offset) % n_nodes for hub in range(n_hubs) for offset in (0, 1)
        ]
        return [
            (f"{prefix}{node}", f"{prefix}{i // 2}") for i, node in enumerate(endpoints)
        ]

    links = (
        make_chain("line", 2001, 2000)
        + make_chain("ring", 9, 9)
        + make_chain("unreached", 5, 5)
    )
    sources = spark.createDataFrame([("line0",), ("line2000",), ("ring0",)], ["node"])
    result = graph.shortest_distances(
        sources, spark.createDataFrame(links, ["node", "hub"])
    )
    expected = [
        (f"line{n}", *min((n, "line0"), (2000 - n, "line2000"))) for n in range(2001)
    ]
    expected += [(f"ring{n}", min(n, 9 - n), "ring0") for n in range(9)]
    assert_same_rows(result.collect(), expected)
    assert len(writes) < 20


@pytest.fixture
def random_links():
    rng = random.Random(5)
    return sorted(
        {(f"n{rng.randrange(90)}", f"h{rng.randrange(90)}") for _ in range(170)}
    )


def test_shortest_distances_matches_brute_force(spark, random_links):
    reached = {source: (0, source) for source in ("n1", "n2", "n3", "alone")}
    for _ in random_links:
        for (a, hub_a), (b, hub_b) in product(random_links, repeat=2):
            if hub_a == hub_b and a in reached:
                candidate = (reached[a][0] + 1, reached[a][1])
                reached[b] = min(reached.get(b, candidate), candidate)
    sources = spark.createDataFrame(
        [("n1",), ("n1",), ("n2",), ("n3",), ("alone",)], "node string"
    )
    result = graph.shortest_distances(
        sources, spark.createDataFrame(random_links, ["node", "hub"])
    )
    assert_same_rows(
        result.collect(), [(node, *nearest) for node, nearest in reached.items()]
    )


def test_propagate_scores_matches_reference_formula(spark, random_links):
    seeds = {f"n{i}": float(i % 9 == 0) for i in range(95)}
    node_hubs = defaultdict(list)
    hub_nodes = defaultdict(list)
    for node, hub in random_links:
        node_hubs[node].append(hub)
        hub_nodes[hub].append(node)
    scores = seeds
    for _ in range(3):
        hub_scores = {
            hub: mean(scores[node] for node in nodes)
            for hub, nodes in hub_nodes.items()
        }
        updated = {
            n: 0.2 * seeds[n] + 0.8 * mean(hub_scores[h] for h in node_hubs[n])
            for n in node_hubs
        }
        scores = seeds | updated
    tables = [
        spark.createDataFrame(list(seeds.items()), ["node", "seed"]),
        spark.createDataFrame(random_links, ["node", "hub"]),
    ]
    result = graph.propagate_scores(*tables, steps=3, damping=0.8)
    assert_same_rows(result.select("node", "score").collect(), scores.items())
