"""Test the operators against plain Python references, using skewed data with one hot key."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from starmart.operators import joins, sizing, skew
from starmart.operators.chains import resolve_chain_ends
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import KeySet, Lookup, lookup, join_lookups
from starmart.operators.ordering import (
    BLOCK,
    exact_percentiles,
    with_block_index,
    with_row_number,
    running_total,
)
from starmart.operators.reshape import union_all
from starmart.operators.versions import (
    as_of_join,
    build_scd2_versions,
    flag_first_per_key,
    latest,
)
from starmart.sources.scratch import materialize
from tests.support import row_multiset, get_executed_plan, create_df, session_settings

pytestmark = pytest.mark.usefixtures("at_scale")

KEYS = [0] * 1000 + [None] * 500 + list(range(1, 1501))
LABELS = {None: "none", **{key: f"label {key}" for key in range(0, 1501, 2)}}


@pytest.fixture(scope="module")
def one_file_of_keys(spark):
    return materialize(
        create_df(spark, [(key,) for key in KEYS], "key int").coalesce(1)
    )


@pytest.fixture(scope="module")
def labels(spark):
    return create_df(spark, list(LABELS.items()), "key bigint, label string")


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(one_file_of_keys, labels, how):
    salted_df = lookup(one_file_of_keys, labels, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(
        one_file_of_keys.join(labels, "key", how)
    )


def test_lookup_matches_rows_without_source_file_after_outer_join(
    spark, one_file_of_keys, labels
):
    df = create_df(spark, [(0, -1)] * 50, "key int, other int")
    unmatched_df = df.join(
        one_file_of_keys.toDF("other_key"), F.col("other") == F.col("other_key"), "left"
    )
    assert row_multiset(lookup(unmatched_df, labels, ["key"])) == row_multiset(
        [(0, -1, None, "label 0")] * 50
    )


def test_null_safe_lookup_matches_null_keys(one_file_of_keys, labels):
    result = lookup(one_file_of_keys, labels, ["key"], nulls_match=True)
    assert row_multiset(result) == row_multiset((key, LABELS.get(key)) for key in KEYS)


def test_salting_spreads_duplicate_rows_from_one_file_across_partitions(
    spark, one_file_of_keys, labels
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(one_file_of_keys.join(labels, "key", "left")) > 1 / 3
        assert largest_task_share(lookup(one_file_of_keys, labels, ["key"])) < 2 / 32


def test_repartition_for_write_splits_only_hot_keys(spark, one_file_of_keys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        repartitioned_df = skew.repartition_for_write(
            one_file_of_keys, ["key"], keys_like=one_file_of_keys
        )
        assert row_multiset(repartitioned_df) == row_multiset(one_file_of_keys)
        assert largest_task_share(repartitioned_df) < 1 / 8
        duplicated_df = skew.repartition_for_write(
            one_file_of_keys.union(one_file_of_keys),
            ["key"],
            keys_like=one_file_of_keys,
        )
        assert (
            duplicated_df.select("key", F.spark_partition_id())
            .distinct()
            .filter("key > 0")
            .count()
            == 1500
        )


def test_lookup_chooses_broadcast_or_salting_by_table_size(
    spark, one_file_of_keys, labels
):
    def get_lookup_plan(threshold):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            return get_executed_plan(lookup(one_file_of_keys, labels, ["key"]))

    size_bytes = sizing.estimate_plan_bytes(labels)
    assert "BroadcastHashJoin" in get_lookup_plan(
        size_bytes
    ) and "_salt" not in get_lookup_plan(size_bytes)
    assert "_salt" in get_lookup_plan(size_bytes - 1)
    assert set(
        re.findall(r"Broadcast\w+Join \[(\w+)", get_lookup_plan(size_bytes // 100))
    ) == {"_key_hash"}


@pytest.mark.parametrize(
    ("rows", "join"),
    [
        (1_000, "BroadcastHashJoin"),
        (200_000, "ShuffledHashJoin"),
        (600_000, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_uncompressed_size(spark, rows, join):
    lookup_df = materialize(
        spark.range(rows).withColumn("name", F.repeat(F.lit("x"), 1000))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert sizing.estimate_plan_bytes(lookup_df) < 10 * 2**20
        assert join in get_executed_plan(lookup(spark.range(10), lookup_df, ["id"]))


def test_tiny_file_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(20_000, numPartitions=1).withColumn(
            "name", F.repeat(F.lit("x"), 10_000)
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert (
            sizing.estimate_plan_bytes(lookup_df) < 2**17
            and not sizing.choose_join_strategy(lookup_df).is_broadcast
        )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert skew.HotKeys(spark.range(5000)).find(["id"]) == [False]


def test_collected_rows_and_plan_size_do_not_grow_with_hot_key_count(
    spark, labels, monkeypatch
):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 0, id % 2000) AS key")
    collected_rows = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_rows.extend(rows := original_collect(self)) or rows,
    )
    plan_sizes = []
    for slots in (64, 64_000):
        hot_keys = skew.HotKeys(df, slots)
        plan = (
            join_lookups(df, [Lookup(labels, ["key"])], hot_keys)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        plan_sizes.append(len(plan.toString()))
    assert len(collected_rows) == 4 and plan_sizes[1] < 1.05 * plan_sizes[0]
    assert (
        hot_keys.with_pieces(df, ["key"])
        .filter(F.col(skew.PIECES) > 1)
        .distinct()
        .count()
        == 2000
    )


@pytest.mark.parametrize(
    ("threshold", "filter_words"), [("10MB", 2**21), ("-1", 2**21), ("-1", 16)]
)
def test_key_set_is_exact_regardless_of_filter_saturation(
    spark, one_file_of_keys, monkeypatch, threshold, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        even_keys = KeySet(materialize(spark.range(0, 1501, 2).toDF("key")))
        assert row_multiset(even_keys.matching(one_file_of_keys)) == row_multiset(
            (key,) for key in KEYS if key is not None and key % 2 == 0
        )
        assert row_multiset(
            union_all(even_keys.others(one_file_of_keys))
        ) == row_multiset((key,) for key in KEYS if key is None or key % 2)


def test_row_numbers_are_consecutive_across_blocks(spark):
    names = [f"{n:x}" for n in range(500)] + ["", "Z", "Ａ", "\U0001d400"]
    df = create_df(spark, [(name,) for name in names], "name string").repartition(5)
    assert with_block_index(df, ["name"]).select(BLOCK).distinct().count() == 8
    assert row_multiset(with_row_number(df, ["name"], "key", first=10)) == row_multiset(
        enumerate(sorted(names), 10)
    )


def test_running_totals_carry_across_blocks(spark):
    values = random.Random(1).choices(range(-50, 100), k=300)
    result = running_total(
        create_df(spark, list(enumerate(values)), "id int, value int"), ["id"], "value"
    )
    assert row_multiset(result) == row_multiset(
        (n, values[n], n + 1, running_sum, sum(values))
        for n, running_sum in enumerate(accumulate(values))
    )


def test_exact_percentiles_handle_groups_spanning_blocks(spark):
    groups = {
        None: random.Random(2).choices(range(200), k=700),
        "pair": [1, 2],
        "same": [7] * 30,
        "ten": range(10),
    }
    df = create_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    expected = [
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (1, 50, 90, 100)
            ),
        )
        for name, values in groups.items()
    ]
    assert row_multiset(
        exact_percentiles(df, ["name"], "value", {f"p{p}": p for p in (1, 50, 90, 100)})
    ) == row_multiset(expected)


def test_latest_preserves_nulls_in_most_recent_record(spark):
    versions = [("k", 1, 9, "old"), ("k", 2, 1, "tied"), ("k", 2, 2, None)]
    df = create_df(spark, versions, "key string, time int, id int, value string")
    assert row_multiset(latest(df, ["key"], ["time", "id"])) == row_multiset(
        [("k", 2, 2, None)]
    )


def test_flag_first_per_key_flags_exactly_one_row_among_duplicates(one_file_of_keys):
    flagged_df = flag_first_per_key(one_file_of_keys, ["key"], ["key"], "first")
    assert row_multiset(flagged_df.drop("first")) == row_multiset(one_file_of_keys)
    assert row_multiset(flagged_df.filter("first").drop("first")) == row_multiset(
        (key,) for key in set(KEYS)
    )


def test_as_of_join_applies_same_day_changes_including_nulls(spark):
    df = create_df(
        spark, [("a", 1), ("a", 2), ("a", 5), ("b", 1)], "key string, day int"
    )
    changes = [("a", None, "x"), ("a", 2, None), ("a", 4, "y"), ("b", 2, "z")]
    result = as_of_join(
        df,
        create_df(spark, changes, "key string, day int, value string"),
        ["key"],
        "day",
    )
    assert row_multiset(result) == row_multiset(
        [("a", 1, "x"), ("a", 2, None), ("a", 5, "y"), ("b", 1, None)]
    )


@pytest.mark.parametrize("longest_run", [1, 4, 150])
def test_scd2_versions_handle_history_spanning_blocks(spark, longest_run):
    rng = random.Random(longest_run)
    values = []
    while len(values) < 400:
        values += [rng.choice(["x", "y", None])] * rng.randint(1, longest_run)
    starts = [
        next(run) for _, run in groupby(enumerate(values), key=lambda state: state[1])
    ]
    ends = [time for time, _ in starts[1:]] + [None]
    expected = [
        ("hot", n + 1, value, start, ends[n], ends[n] is None)
        for n, (start, value) in enumerate(starts)
    ]
    history_df = create_df(
        spark,
        [("hot", *state) for state in enumerate(values)],
        "key string, time int, value string",
    )
    assert row_multiset(
        build_scd2_versions(history_df, "key", "time", ["value"])
    ) == row_multiset(expected)


def test_resolve_chain_ends_handles_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    cycle_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -5), (-5, -3)]
    expected = [(n, 300, 300 - n) for n, _ in chain_edges] + [
        (n, None, None) for n, _ in cycle_edges
    ]
    assert row_multiset(
        resolve_chain_ends(
            create_df(spark, chain_edges + cycle_edges, "node bigint, next bigint")
        )
    ) == row_multiset(expected)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
