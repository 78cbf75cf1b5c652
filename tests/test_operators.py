import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, sqrt, when

from tests.support import NO_BROADCAST_CONF, assert_rows_equal, rows, settings
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import create_small_df
from wardhouse.operators.intervals import aggregate_enclosing_intervals
from wardhouse.operators.joins import skew_join
from wardhouse.operators.running import (
    max_before,
    min_before,
    sum_before,
    sum_before_in_order,
)
from wardhouse.operators.substrings import join_on_substring
from wardhouse.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def max_window_partition_size(df):
    """Return the row count of the largest window partition in the DataFrame's plan."""
    spark, max_size = df.sparkSession, 0
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    nodes = [df._jdf.queryExecution().analyzed()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Window":
            keys = node.partitionSpec()
            child_df = DataFrame(
                dataset_class.ofRows(spark._jsparkSession, node.child()), spark
            )
            sizes = child_df.groupBy(
                *(keys.apply(i).name() for i in range(keys.size()))
            ).count()
            max_size = max(max_size, sizes.agg(F.max("count")).first()[0])
    return max_size


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    return spark.range(0, 6000, 1, 16).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF):
        result = skew_join(skewed, lookup_df, "key", how)
        assert_rows_equal(
            result, skewed.join(lookup_df, "key", how).select(*result.columns)
        )


@pytest.mark.parametrize("key_type", ["int", "decimal(12,2)", "double", "string"])
def test_skew_join_handles_mixed_key_types_with_and_without_broadcast(
    spark, skewed, key_type
):
    lookup_df = spark.range(100).select(col("id").cast(key_type).alias("key"))
    broadcast_rows = rows(skew_join(skewed, lookup_df, "key", "inner"))
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            rows(skew_join(skewed, lookup_df, "key", "inner")) == broadcast_rows != []
        )


def test_skew_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(3000).withColumnRenamed("id", "key")
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_task_share(skew_join(skewed, lookup_df, "key")) < 1 / 8


def test_skew_join_distributes_duplicates_from_single_file(spark, skewed):
    lookup_df = spark.range(3000).withColumnRenamed("id", "key")
    single_file_df = materialize(skewed.select("key").coalesce(1))
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        assert largest_task_share(skew_join(single_file_df, lookup_df, "key")) < 1 / 8


def test_skew_join_uses_retry_safe_order_independent_salt_after_shuffle(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        result = skew_join(
            materialize(skewed).distinct(), skewed.select("key").distinct(), "key"
        )
    plan = result._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "spark_partition_id" in plan and "monotonically_increasing_id" not in plan


@pytest.mark.parametrize(
    ("operator", "aggregate"),
    [(sum_before, F.sum), (min_before, F.min), (max_before, F.max)],
)
def test_running_aggregates_match_window_functions(spark, operator, aggregate):
    df = spark.range(500).select(
        "id", (col("id") % 3).alias("key"), F.hash("id").alias("x")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("before", aggregate("x").over(preceding_window))
    result = operator(df, "before", "x", ["key"], floor(sqrt("id")), ["id"])
    assert_rows_equal(
        result, expected.fillna(0) if operator is sum_before else expected
    )


def test_ranking_is_continuous_across_range_partitions(spark):
    df = spark.range(999, -1, -1).withColumn("one", lit(1))
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = sum_before_in_order(df, "position", "one", [], ["id"])
        assert_rows_equal(ranked_df, [(n, 1, n) for n in range(1000)])
        assert largest_task_share(ranked_df) < 0.6


def test_enclosing_interval_aggregates_match_brute_force(spark):
    rng = random.Random(2)
    positions = [*range(-40, 41), -9_000_000_000, 9_000_000_000, 2**31 - 1, 2**31]
    intervals = [
        (
            rng.choice("ab"),
            *sorted(rng.choices(positions, k=2)),
            rng.randint(0, 2),
            label,
        )
        for label in range(300)
    ]
    intervals += [("c", position, position, 1, 0) for position in (4, 7)]
    points = [(key, position) for key in "abcd" for position in positions]
    expected = []
    for key, position in points:
        if enclosing := [
            i for i in intervals if i[0] == key and i[1] <= position <= i[2]
        ]:
            expected.append(
                (
                    key,
                    position,
                    sum(i[3] for i in enclosing),
                    min(i[4] for i in enclosing),
                )
            )
    schema = "key string, first bigint, last bigint, weight int, label int"
    result = aggregate_enclosing_intervals(
        create_small_df(spark, points, "key string, at bigint"),
        create_small_df(spark, intervals, schema),
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("step", [1, 1_500], ids=["dense", "over the years"])
def test_window_partitions_stay_small_for_hot_key(spark, step):
    boundary = 1_610_612_736
    five_years = 5 * 365 * 86_400
    intervals = [
        ("a", boundary - five_years, boundary + five_years, 1, 2),
        ("a", boundary - 9, boundary + 9, 1, 1),
    ]
    position = (col("id") * step + boundary).alias("at")
    result = aggregate_enclosing_intervals(
        spark.range(-100_000, 100_000).select(lit("a").alias("key"), position),
        create_small_df(
            spark, intervals, "key string, first long, last long, weight int, label int"
        ),
    )
    overlap_count = 2 * (9 // step) + 1
    counts = result.groupBy("weight", "label").count()
    assert_rows_equal(counts, [(1, 2, 200_000 - overlap_count), (2, 1, overlap_count)])
    assert max_window_partition_size(result) < 0.03 * 200_000


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = range(300)
    star = range(1000, 1200)
    ring = range(2000, 2005)
    edges = [*zip(chain, chain[1:]), *((star[-1], leaf) for leaf in star[:-1])]
    edges += [*zip(ring, [*ring[1:], ring[0]])] * 2
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]


def test_substring_join_matches_brute_force(spark):
    texts = [
        "",
        "a",
        "50% of",
        "a_b (.*)",
        "two\nlines",
        "\U0001f600\U0001f600é",
        "aaaaab",
        None,
    ]
    substrings = [
        "",
        "a",
        "% of",
        "%",
        "_",
        ".*",
        "o\nli",
        "\U0001f600é",
        "aaaab",
        "aaaac",
        "s",
        None,
    ]
    result = join_on_substring(
        create_small_df(spark, zip(texts), "text string"),
        "text",
        create_small_df(spark, zip(substrings), "piece string"),
        "piece",
    )
    assert_rows_equal(
        result, [(t, s) for t in texts[:-1] for s in substrings[:-1] if s in t]
    )
