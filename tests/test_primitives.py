"""Test joins, running totals, quantiles and connected components against brute-force references.

Also covers fingerprints and physical query plans.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from fullyear.functions.fingerprints import multiset_fingerprint
from fullyear.operators.components import connected_components
from fullyear.operators.joins import join_lookup, salted_join
from fullyear.operators.ordering import exact_quantiles, running_totals
from fullyear.plans.inputs import Inputs
from fullyear.session import GROUP_ROWS, configured
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_by_key, collect_rows

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, any_size, how):
    keys = ["hot"] * 40 + [None] * 10 + ["cold", "twice", "absent"]
    facts_df = make_df(
        spark, [(key, n % 30) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [
        ("hot", 1),
        ("cold", 2),
        ("twice", 3),
        ("twice", 4),
        (None, 5),
        ("unused", 6),
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, value int")
    assert_same_rows(
        join_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(30_000).toDF("key")
    with configured(spark, NO_COALESCE_CONFIG | {GROUP_ROWS.key: 200}):
        partition_ids_df = salted_join(facts_df, lookup_df, ["key"]).select(
            spark_partition_id().alias("task")
        )
        partition_sizes = Counter(row["task"] for row in collect_rows(partition_ids_df))
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 30_000 / 5


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "big", "big", "big", None]), n, rng.randint(-5, 9))
        for n in range(300)
    ]
    rows.append(("single", 0, 4))
    df = make_df(spark, rows, "key string, n int, value bigint")
    with configured(spark, NO_COALESCE_CONFIG):
        result = rows_by_key(
            running_totals(df, ["key"], [desc("n")], ["value"]), "key", "n"
        )
    for key, n, _ in rows:
        assert result[key, n]["value_running"] == sum(
            v for k, m, v in rows if k == key and m >= n
        )
        assert result[key, n]["value_overall"] == sum(v for k, _, v in rows if k == key)


@pytest.mark.parametrize("times", [None, "times"])
def test_quantiles_are_exact(spark, any_size, times):
    rng = random.Random(2)
    group_sizes = {
        "one": 1,
        "two": 2,
        "odd": 101,
        "even": 200,
        "sketched": 2000,
        "large": 60_001,
    }
    rows = [
        (key, rng.choice([rng.gauss(0, 1), rng.gauss(0, 1), 0.5]), rng.randint(1, 3))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    rows += [
        ("odd", None, 1),
        ("none", None, 1),
        ("even", 0.25, 0),
        *[("ties", 3.0, 2)] * 9,
    ]
    df = make_df(spark, rows, "key string, x double, times bigint").withColumn(
        "y", -col("x")
    )
    quantile_specs = {
        "low": ("x", 0.25),
        "middle": ("x", 0.5),
        "top": ("x", 1.0),
        "other": ("y", 0.9),
    }
    with configured(spark, NO_COALESCE_CONFIG):
        result = collect_rows(exact_quantiles(df, ["key"], quantile_specs, times=times))

    values_by_key = defaultdict(list)
    for key, x, count in rows:
        values_by_key[key] += [] if x is None else [x] * (count if times else 1)
    expected = [
        {"key": key, "n_values": len(xs)}
        | {
            name: (
                float(np.quantile(xs if column == "x" else np.negative(xs), p))
                if xs
                else None
            )
            for name, (column, p) in quantile_specs.items()
        }
        for key, xs in values_by_key.items()
    ]
    assert_same_rows(result, expected)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain_nodes = random.Random(3).sample(range(1, 201), 200)
    star_edges = [(5000, leaf) for leaf in range(1000, 1100)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (777, 777),
    ]
    result = rows_by_key(
        connected_components(make_df(spark, edges, "node bigint, root bigint")), "node"
    )
    nodes_by_root = {1: range(2, 201), 1000: [*range(1001, 1100), 5000], -3: [-1, -2]}
    expected = {node: root for root, nodes in nodes_by_root.items() for node in nodes}
    assert {node: row["root"] for node, row in result.items()} == expected


def test_fingerprint_is_sensitive_to_duplicates_and_null_position(spark):
    multisets = {
        "plain": [("a", "b"), ("c", None)],
        "reordered": [("c", None), ("a", "b")],
        "null moved": [("a", "b"), (None, "c")],
        "empty text": [("a", "b"), ("c", "")],
        "recut": [("ab", ""), ("c", None)],
        "first thrice": [("a", "b")] * 3 + [("c", None)],
        "second thrice": [("a", "b")] + [("c", None)] * 3,
    }
    rows = [(name, *row) for name, multiset in multisets.items() for row in multiset]
    df = make_df(spark, rows, "bag string, x string, y string")
    fingerprints = dict(df.groupBy("bag").agg(multiset_fingerprint("x", "y")).collect())
    assert fingerprints["plain"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(multisets) - 1


def test_panel_plan_uses_single_shuffle_with_partial_aggregation(
    spark, small_dir, capsys
):
    plan = capture_plan(Inputs(spark, small_dir).panel("23"), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan
    assert "StringStartsWith(file_name,23)" in plan
    assert "StringContains(source,tx)" in plan
    assert "received_at" not in plan
    assert plan.count("regexp_replace") == 1


def test_estimates_plan_uses_single_shuffle_and_no_python_udfs(
    spark, small_dir, capsys
):
    plan = capture_plan(Inputs(spark, small_dir).estimation("23").estimates, capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_catalog_above_broadcast_threshold_uses_sort_merge_join(
    spark, small_dir, beyond_limits, capsys
):
    assert "SortMergeJoin" in capture_plan(Inputs(spark, small_dir).panel(), capsys)
