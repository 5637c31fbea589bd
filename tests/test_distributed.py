"""Test distributed primitives against reference implementations and check their skew handling."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, spark_partition_id, zeroifnull

from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows, to_multiset, collect_sorted
from tests.support.settings import session_settings
from tieout.distributed.graphs import connected_components, find_roots
from tieout.distributed.joins import lookup_join, salted_join
from tieout.distributed.ordered import (
    drop_first_per_group,
    running_totals,
    with_next_value,
    with_row_number,
)
from tieout.distributed.settings import HOT_GROUP_ROWS_SETTING
from tieout.distributed.similarity import find_similar_text_pairs


@pytest.fixture
def skewed(splitting_spark):
    """Return 3,000 skewed rows: half have the key 'hot' and a quarter have a null key."""
    return splitting_spark.range(0, 3000, 1, 8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN CAST(id % 400 AS STRING) END AS key",
        "id * 7919 % 3000 AS position",
        "nullif(id % 7, 0) AS value",
    )


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []], ids=["per group", "whole table"])
def test_running_totals_match_window_sum(skewed, keys):
    value = zeroifnull("value") - 2
    order_by = [desc("position")]
    result_df = running_totals(
        skewed, keys, order_by, {"so_far": value}, {"in_all": value}
    )
    window = Window.partitionBy(*keys)
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum(value).over(window.orderBy(*order_by)),
            "in_all": F.sum(value).over(window),
        }
    )
    assert_same_rows(to_multiset(result_df), to_multiset(expected_df))
    assert max_partition_share(result_df) < 0.3


def test_with_next_value_matches_window_lead(skewed):
    result_df = with_next_value(skewed, ["key"], ["position"], "value")
    next_value = lead("value").over(Window.partitionBy("key").orderBy("position"))
    assert_same_rows(
        to_multiset(result_df), to_multiset(skewed.withColumn("next_value", next_value))
    )
    assert max_partition_share(result_df) < 0.3


def test_with_row_number_matches_window_with_heavily_duplicated_row(skewed):
    df = skewed.selectExpr(
        "key", "IF(key = 'hot' AND position > 20, 9, position) AS position"
    )
    result_df = with_row_number(df, ["key"], ["position"], "number")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    assert_same_rows(
        to_multiset(result_df), to_multiset(df.withColumn("number", row_number))
    )
    assert max_partition_share(result_df) < 0.3


@pytest.mark.parametrize(
    "order", ["position", "position div 2500"], ids=["distinct", "repeated"]
)
def test_drops_only_first_row_per_group_even_if_not_sampled(skewed, order):
    df = skewed.selectExpr("key", f"{order} AS position")
    with session_settings(df.sparkSession, {HOT_GROUP_ROWS_SETTING: "500"}):
        result_df = drop_first_per_group(df, ["key"], "position")
        assert_same_rows(
            to_multiset(result_df),
            to_multiset(df) - to_multiset(df.groupBy("key").min("position")),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("key = 'hot' OR key < '3'").groupBy("key").count()
    result_df = salted_join(skewed, lookup_df, "key", "position", how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        to_multiset(result_df, *expected_df.columns), to_multiset(expected_df)
    )
    assert max_partition_share(result_df) < 0.3 < max_partition_share(expected_df)


def test_lookup_join_to_aggregate_lets_aqe_split_skewed_partitions(skewed):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    counts_df = skewed.groupBy("key").count()
    with session_settings(skewed.sparkSession, low_skew_thresholds):
        result_df = lookup_join(skewed, counts_df, "key")
        expected_df = skewed.join(counts_df, "key", "left")
        assert_same_rows(to_multiset(result_df), to_multiset(expected_df))
        assert max_partition_share(result_df) < 0.3 < max_partition_share(expected_df)


@pytest.mark.parametrize("length", [1, 4, 5, 16, 17, 300])
def test_find_roots_handles_any_depth_and_detects_cycles(spark, length):
    chain = [(node, node - 1 if node else None) for node in range(length)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    edges_df = spark.createDataFrame(
        [*chain, *cycles, (-8, -99)], "node int, parent int"
    )
    expected = [(node, 0, node, False) for node in range(length)]
    expected += [(-8, -8, 0, True), *((node, None, None, None) for node, _ in cycles)]
    assert_same_rows(to_multiset(find_roots(edges_df)), Counter(expected))


def test_connected_components_match_brute_force(splitting_spark):
    rng = random.Random(4)
    path_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(1000, leaf) for leaf in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = path_edges + star_edges + random_edges

    expected: list[set] = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        splitting_spark.createDataFrame(edges, "node int, other int")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


@pytest.mark.parametrize("bucket_limit", [2, 1000], ids=["refined", "paired at once"])
def test_similar_text_pairs_match_brute_force_within_two_edits(spark, bucket_limit):
    rng = random.Random(5)
    short_texts = {
        "".join(rng.choices("ab\U0001f642", k=rng.randrange(9))) for _ in range(250)
    }
    templated_texts = {
        f"holding{''.join(rng.choices('xyz', k=rng.randint(3, 6)))}ltd"
        for _ in range(90)
    }
    long_text = "".join(rng.choices("abcdefgh", k=2500))
    texts = [
        *short_texts,
        *templated_texts,
        long_text,
        f"x{long_text}y",
        long_text[1:900] + long_text[901:],
        f"xyz{long_text}",
    ]

    expected = Counter()
    for pair in combinations(texts, 2):
        if (distance := edit_distance(*pair, limit=2)) is not None:
            expected[frozenset(pair), distance] += 1
    rows = [("block", text) for text in texts] + [("other block", "ab")]
    pairs_df = find_similar_text_pairs(
        spark.createDataFrame(rows, "block string, text string"), bucket_limit
    )
    actual = Counter(
        (frozenset([row.text, row.other_text]), row.distance)
        for row in pairs_df.collect()
    )
    assert_same_rows(actual, expected)
