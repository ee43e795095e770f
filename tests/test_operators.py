import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    repeat,
    spark_partition_id,
    when,
)
from tallyweir.operators.lookup import BROADCAST_BYTES_SETTING, LookupTable, lookup_join
from tallyweir.operators.minute_series import (
    fill_missing_minutes,
    aggregate_by_minute,
    moving_means,
)
from tallyweir.operators.numbering import with_group_positions, with_index
from tallyweir.operators.pagerank import pagerank
from tallyweir.operators.repeats import DeduplicationRule
from tallyweir.operators.skew import HOT_ROWS_SETTING, cluster_by, compute_salt_counts
from tallyweir.session import settings
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, n_rows=9000):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def largest_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_flag_duplicates(rows, dedup_window):
    last_kept_times, flagged_rows = {}, []
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        _, key, event_time = row
        is_duplicate = (
            key in last_kept_times and event_time - last_kept_times[key] < dedup_window
        )
        if not is_duplicate:
            last_kept_times[key] = event_time
        flagged_rows.append((*row, is_duplicate))
    return flagged_rows


def random_events(seed, dedup_window):
    """Generate events for sparse keys and two hot keys: one uniform, one bursting at the same offset in every window."""
    rng = random.Random(seed)
    step = dedup_window / 3600
    events = [
        (
            rng.choice([*"abcdefgh", None]),
            timestamp_at() + dedup_window * rng.uniform(-3, 30),
        )
        for _ in range(300)
    ]
    events += [
        ("even", timestamp_at() + dedup_window * rng.uniform(0, 12)) for _ in range(700)
    ]
    events += [
        (
            "crowded",
            timestamp_at()
            + dedup_window * rng.randrange(25)
            + step * rng.randrange(-30, 60) / 10,
        )
        for _ in range(1500)
    ]
    rng.shuffle(events)
    return [(index, *event) for index, event in enumerate(events)]


@pytest.mark.parametrize("horizon", [timedelta(hours=1), timedelta(seconds=7)])
@pytest.mark.parametrize("hot", [False, True])
def test_deduplication_matches_sequential_reference(spark, request, horizon, hot):
    if hot:
        request.getfixturevalue("large_table_plans")
    events = random_events(horizon.seconds, horizon)
    events_df = create_df(spark, events, "id bigint, key string, time timestamp")
    assert (compute_salt_counts(events_df, ["key"]) is not None) == hot
    rule = DeduplicationRule(["key"], "time", ["id"], horizon)
    expected = reference_flag_duplicates(events, horizon)
    assert_rows_equal(rule.flag(events_df), expected)
    assert_rows_equal(
        rule.drop(events_df),
        [row for *row, is_duplicate in expected if not is_duplicate],
    )


def test_small_lookup_table_is_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(make_skewed_df(spark), spark.range(10).toDF("key"), ["key"])
        )


@pytest.mark.parametrize("hot_rows", ["1", "1000000"])
def test_large_lookup_table_is_not_broadcast_regardless_of_file_size(spark, hot_rows):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), repeat(lit("x"), 10_000).alias("text")
    )
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "1000000", HOT_ROWS_SETTING: hot_rows}
    ):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(make_skewed_df(spark), lookup_df, ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_matches_regular_join(spark, large_table_plans, how):
    skewed_df = make_skewed_df(spark, 900).union(
        create_df(spark, [(-1, None)] * 300, "id bigint, key bigint")
    )
    lookup_df = spark.range(0, 900, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_large_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, large_table_plans
):
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}):
        lookup_table = LookupTable(spark.range(9000).toDF("key"), ["key"])
        assert (
            largest_partition_fraction(
                lookup_table.join(make_skewed_df(spark).select("key"), "inner")
            )
            < 0.2
        )


def test_cluster_by_assigns_more_partitions_to_hot_keys(spark, large_table_plans):
    skewed_df = make_skewed_df(spark).withColumn("key", col("key") % 30)
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}):
        clustered_df = cluster_by(skewed_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partitions_per_key = dict(
            collect_sorted_rows(clustered_df.groupBy("key").agg(count_distinct("task")))
        )
    assert partitions_per_key.pop(0) > 8 and max(partitions_per_key.values()) <= 3


def test_index_is_contiguous_and_ordered_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = with_index(make_skewed_df(spark), ["key"])
    indexed_rows = collect_sorted_rows(indexed_df, "index", "key")
    assert indexed_rows == list(enumerate(sorted(key for _, key in indexed_rows)))
    assert largest_partition_fraction(indexed_df) < 0.25


def test_group_positions_restart_in_every_group(spark):
    keys = ["b"] * 500 + ["a", "B", "😀", "～", ""] * 3
    with settings(spark, NO_COALESCE_CONF):
        positions_df = with_group_positions(
            create_df(spark, enumerate(keys), "id int, key string"), ["key"], ["id"]
        )
    key_counts, expected = Counter(), []
    for index, key in enumerate(keys):
        expected.append((index, sorted(set(keys)).index(key), key_counts[key]))
        key_counts[key] += 1
    assert (
        collect_sorted_rows(positions_df, "id", "group_index", "position") == expected
    )


def test_multi_year_gap_fill_is_distributed_across_partitions(spark):
    gap_minutes = 2 * 365 * 1440
    filled_df = fill_missing_minutes(
        create_df(
            spark,
            [("a", timestamp_at(-gap_minutes), 1), ("a", timestamp_at(), 2)],
            "key string, minute timestamp, n int",
        ),
        ["key"],
    )
    assert tuple(
        filled_df.agg(F.count("*"), count_distinct("minute"), F.sum("n")).first()
    ) == (gap_minutes + 1, gap_minutes + 1, 3)
    assert largest_partition_fraction(filled_df) < 0.25


def test_moving_means_are_weighted_by_count_and_not_zero_filled(spark):
    rows = [
        ("a", timestamp_at(0), 1.0),
        ("a", timestamp_at(0, 59), 2.0),
        ("a", timestamp_at(1), 6.0),
        ("a", timestamp_at(4), float("nan")),
    ]
    totals_df = aggregate_by_minute(
        create_df(spark, rows, "key string, time timestamp, value double"),
        ["key"],
        "time",
        "value",
    )
    expected = [(2, 1.5), (3, 3.0), (1, 6.0), (0, None), (0, None)]
    assert_rows_equal(
        moving_means(totals_df, ["key"], 2),
        [("a", timestamp_at(minute), *row) for minute, row in enumerate(expected)],
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_matches_numpy_power_iteration(spark, large_table_plans, iterations):
    nodes = ["a", "b", "c", "", "alone"]
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("", "a", 2)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    nodes_df = create_df(spark, [(node,) for node in nodes], "node string")
    ranks_df = pagerank(
        nodes_df,
        create_df(spark, edges, "source string, target string, weight bigint"),
        iterations,
    )
    assert_rows_equal(ranks_df, zip(nodes, scores.tolist()))


def test_large_lookup_join_matches_hot_keys_of_narrower_type(spark, large_table_plans):
    joined_df = LookupTable(spark.range(3), ["id"], stored=True).join(
        create_df(spark, [(1,)] * 50, "id int"), "inner"
    )
    assert joined_df.count() == 50
