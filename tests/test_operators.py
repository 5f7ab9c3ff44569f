"""Test the skew-resistant operators against their naive, single-task equivalents."""

import json
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, median, row_number, spark_partition_id

from fleetmeter.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from fleetmeter.operators.ordering import (
    compute_exact_medians,
    add_row_number,
    add_preceding_sum,
    find_value_changes,
)
from fleetmeter.operators.parsing import (
    evaluate_once,
    with_json_object,
    with_report_fields,
)
from fleetmeter.operators.streaks import is_streak_end, streak_id
from tests.support import assert_same_rows, frame, physical_plan, rows


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame with half its rows on one hot key. AQE coalescing is disabled to keep partitions split."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(5)
    records = [
        (
            rng.choice(["hot", f"key-{rng.randrange(400)}"]),
            rng.randrange(20),
            row_id,
            rng.choice("aaab"),
        )
        for row_id in range(4_000)
    ]
    return frame(
        spark, "key string, time int, id int, value string", records
    ).repartition(8)


def test_row_number_matches_window_function(skewed):
    expected = row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(
        add_row_number(skewed, ["key"], ["time", "id"], "place"),
        skewed.withColumn("place", expected),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_sum_matches_window_function(skewed, keys):
    df = skewed.withColumn("key", expr("nullif(key, 'hot')"))
    expected = F.sum("time").over(Window.partitionBy(*keys).orderBy("id")) - col("time")
    assert_same_rows(
        add_preceding_sum(df, keys, ["id"], "time", "before"),
        df.withColumn("before", expected),
    )


def test_exact_medians_match_builtin_median(skewed):
    df = skewed.selectExpr("nullif(key, 'hot') AS key", "nullif(time, 3) AS time")
    expected = (
        df.groupBy("key")
        .agg(median("time").alias("median"))
        .filter("median IS NOT NULL")
    )
    assert_same_rows(compute_exact_medians(df, ["key"], "time"), expected)


def test_value_changes_match_window_function_with_many_duplicates(skewed):
    previous_value = lag("value").over(Window.partitionBy("key").orderBy("time", "id"))
    expected = skewed.withColumn("before", previous_value).filter("before != value")
    hot_row_df = expected.filter("key = 'hot'").orderBy("id").limit(1).drop("before")
    duplicated_df = skewed.union(
        hot_row_df.withColumn("copy", expr("explode(sequence(1, 3000))"))
        .repartition(6)
        .drop("copy")
    )
    assert_same_rows(
        find_value_changes(duplicated_df, ["key"], ["time", "id"], "value", "before"),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_matches_regular_join(skewed, setting, how, limit):
    setting(BROADCAST_LIMIT_SETTING, limit)
    fact_df = skewed.withColumn("key", expr("nullif(key, 'key-1')"))
    lookup_df = (
        skewed.filter("key NOT LIKE '%7'")
        .selectExpr("key", "upper(key) AS name")
        .distinct()
    )
    assert_same_rows(
        Lookup.measure(lookup_df).attach(fact_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(skewed):
    plan = physical_plan(
        Lookup.measure(skewed.select("key").distinct()).attach(skewed, ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_splits_hot_key_across_partitions(skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = Lookup.measure(skewed.select("key").distinct()).attach(skewed, ["key"])
    rows_per_task = (
        joined.withColumn("task", spark_partition_id())
        .filter("key = 'hot'")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in rows(rows_per_task)]
    assert len(counts) >= 4 and max(counts) < sum(counts) / 2


def test_streak_ids_and_end_flags(spark):
    spans = frame(
        spark,
        "key string, first int, last int",
        [("a", 1, 1), ("a", 2, 2), ("a", 3, 6), ("a", 8, 8), ("b", 9, 9)],
    )
    streaks_df = spans.withColumns(
        {
            "streak": streak_id(["key"], "first", "last"),
            "third": is_streak_end(["key"], "first", 3),
        }
    )
    bounds_df = (
        streaks_df.groupBy("key", "streak")
        .agg(F.min("first"), F.max("last"))
        .drop("streak")
    )
    assert rows(bounds_df) == [("a", 1, 6), ("a", 8, 8), ("b", 9, 9)]
    assert rows(streaks_df.filter("third"), "key", "first") == [("a", 3)]


def test_evaluate_once_prevents_inlining_into_filters(spark):
    hashed = evaluate_once(spark.range(10), digest=expr("md5(string(id))"))
    assert (
        physical_plan(hashed.filter("digest > '1' AND digest < 'e'")).count("md5(") == 1
    )


@pytest.mark.parametrize(
    "valid",
    [
        '{"a":"x\\n","b":{"c":"y","d":[1,{"e":null}]},"f":"z"}',
        '{"a":"é","d":[1],"f":2}',
    ],
)
def test_json_parses_iff_input_is_single_valid_object(spark, valid):
    # Corrupt the synthetic JSON with a single deletion, insertion or truncation at every position.
    texts = {
        valid[:pos] + suffix
        for pos in range(len(valid) + 1)
        for suffix in ("", valid[pos + 1 :])
    }
    texts |= {
        valid[:pos] + char + valid[pos:]
        for pos in range(len(valid) + 1)
        for char in "{}[],:\"'x\\\t"
    }
    texts |= {
        valid + suffix
        for suffix in (
            ',"name":"x"',
            ',"complete":true} junk',
            "] junk",
            f",{valid}",
            ',"content":{}',
        )
    }

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    input_df = frame(spark, "text string", [(text,) for text in texts])
    parsed = with_json_object(
        input_df, "object", col("text"), "a string, b struct<c: string>, f string"
    )
    assert {
        text for (text,) in rows(parsed.filter("object IS NOT NULL"), "text")
    } == set(filter(is_json_object, texts))


@pytest.mark.parametrize(("last_wins", "repeated"), [(False, "1"), (True, "")])
def test_extracts_report_fields(spark, last_wins, repeated):
    report = frame(
        spark,
        "text string",
        [("x CPU(s): 0\r\n CPU(s) :\t1 \r\nTime: 10:30\nCPU(s):\nplain",)],
    )
    fields = with_report_fields(
        report,
        col("text"),
        {"cpus": "CPU(s)", "time": "Time", "none": "plain"},
        last_wins,
    )
    assert rows(fields, "cpus", "time", "none") == [(repeated, "10:30", None)]
