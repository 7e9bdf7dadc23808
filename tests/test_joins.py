"""Tests for join results under broadcast and shuffle strategies, and for skew handling."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, get_final_plan
from tests.support.frames import create_df
from tillhouse import RawTables
from tillhouse.operators.joins import (
    Series,
    fits_broadcast,
    flag_members,
    lookup,
    lookup_as_of,
    lookup_roles,
    lookup_with_series,
    not_in,
    semi_join,
    anti_join,
)
from tillhouse.operators.skew import hot_keys
from tillhouse.sources.documents import (
    join_billing_lines,
    billing_headers,
    read_billing_items,
)

# Thresholds scaled down so that a few megabytes behave like a large table.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_path(request, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash(*df.columns) % 2))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_preserves_fact_rows_and_never_matches_null_keys(spark, either_path):
    facts = create_df(
        spark, "id int, k string", [(1, "a"), (2, "A"), (3, None), (4, "a")]
    )
    dimension = create_df(spark, "k string, v int", [("a", 10), (None, 20)])
    expected = [(1, "a", 10), (2, "A", None), (3, None, None), (4, "a", 10)]
    assert_rows(lookup(facts, dimension, ["k"], spread=["id"]), expected)
    assert_rows(
        lookup(facts, dimension, {"k": F.lower("k")}, how="inner").select("id"),
        [(1,), (2,), (4,)],
    )


def test_lookup_with_series_uses_one_join_and_matches_keys_missing_from_dimension(
    spark, either_path
):
    facts = create_df(
        spark,
        "k string, day int",
        [("a", 1), ("a", 2), ("a", 3), ("a", None), ("b", 1), (None, 1)],
    )
    dimension = create_df(spark, "k string, name string", [("a", "listed")])
    price_rows = [
        ("a", 1, 10),
        ("a", 2, None),
        ("a", None, 30),
        ("b", 1, 40),
        (None, 1, 50),
    ]
    prices = Series(
        create_df(spark, "k string, on int, amount int", price_rows),
        "on",
        "amount",
        at="day",
    )
    joined = lookup_with_series(facts, dimension, ["k"], {"price": prices})
    matched_rows = [
        ("a", day, "listed", 10 if day == 1 else None) for day in (1, 2, 3, None)
    ]
    assert_rows(joined, [*matched_rows, ("b", 1, None, 40), (None, 1, None, None)])
    assert get_final_plan(joined).count("Join") == 1


def test_lookup_roles_joins_role_playing_dimension(spark, either_path):
    trips = create_df(spark, "origin int, goal int", [(1, 2), (2, None)])
    places = create_df(spark, "code int, name string", [(1, "north"), (2, "south")])
    joined = lookup_roles(trips, places, "code", {"from": "origin", "to": "goal"})
    assert_rows(
        joined.select("from_name", "to_name"), [("north", "south"), ("south", None)]
    )


def test_membership_joins_do_not_fan_out_on_duplicate_keys(spark, either_path):
    facts = create_df(spark, "k int", [(1,), (2,), (None,)])
    members = create_df(spark, "k int", [(1,), (1,), (None,)])
    assert_rows(
        flag_members(facts, members, ["k"], "member"),
        [(1, True), (2, False), (None, False)],
    )
    assert_rows(semi_join(facts, members, ["k"]), [(1,), (None,)])
    assert_rows(anti_join(facts, members, ["k"]), [(2,)])


@pytest.mark.parametrize(
    ("others", "expected"), [([], [1, 2, None]), ([1], [2]), ([1, None], [])]
)
def test_not_in_follows_sql_null_semantics(spark, either_path, others, expected):
    df = create_df(spark, "k int", [(1,), (2,), (None,)])
    assert_rows(
        not_in(df, "k", create_df(spark, "x int", zip(others)), "x"), zip(expected)
    )


def test_lookup_as_of_returns_latest_row_on_or_before_each_date(spark, either_path):
    rng = random.Random(1)
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(400)]
    history = [(key, day) for key in "ab" for day in rng.sample(days[20:350], 12)] + [
        ("a", None),
        (None, days[0]),
    ]
    fact_rows = [
        (key, day) for key in ("a", "b", "c", None) for day in (*days, None, date.max)
    ]
    facts = create_df(spark, "k string, on date", fact_rows)
    versions = create_df(spark, "k string, since date", history)
    actual = lookup_as_of(facts, versions, {"k": "k"}, "on", "since")

    def get_latest_effective_date(key, day):
        effective_dates = (
            valid_from
            for k, valid_from in history
            if key and day and valid_from and k == key and valid_from <= day
        )
        return max(effective_dates, default=None)

    assert_rows(
        actual,
        [(key, day, get_latest_effective_date(key, day)) for key, day in fact_rows],
    )


def test_only_small_inputs_are_broadcast(spark):
    assert fits_broadcast(spark.range(100).join(spark.range(100), "id"))
    assert not fits_broadcast(spark.range(10**9).groupBy(F.col("id") % 7).count())


def test_aqe_splits_hot_key_when_dimension_is_aggregated(
    spark, without_broadcast, configure
):
    configure(LOW_SKEW_THRESHOLDS)
    facts = spark.range(0, 600_000, 1, 24).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined = lookup(
        facts,
        spark.range(100_000).groupBy((F.col("id") % 50_000).alias("k")).count(),
        ["k"],
    )
    assert "skew=true" in get_final_plan(joined.agg(F.sum(F.hash("id", "count"))))


def test_null_keys_are_salted_without_aqe(spark, without_broadcast, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    facts = spark.range(40_000).withColumn(
        "k", F.when(F.col("id") % 10 == 0, F.col("id"))
    )
    dimension = spark.range(1000).select(F.col("id").alias("k"), F.col("id").alias("v"))
    assert largest_task_share(lookup(facts, dimension, ["k"], spread=["id"])) < 0.2


@pytest.mark.parametrize("sources", [("EC",), ("EC", "PE")])
def test_unskewed_billing_join_shuffles_each_side_once(
    spark, sample, without_broadcast, sources
):
    raw = RawTables(spark, sample.folder)
    lines = join_billing_lines(
        read_billing_items(raw, *sources), billing_headers(raw, *sources)
    )
    assert get_final_plan(lines).count("Exchange") == 2


@pytest.mark.parametrize(
    ("positions", "distinct_lines"),
    [(600_000, 600_000), (1, 400_001)],
    ids=["lines", "copies"],
)
def test_skewed_document_is_split_across_partitions(
    spark, without_broadcast, configure, positions, distinct_lines
):
    configure({"spark.sql.adaptive.enabled": "false"})
    row_id = F.col("id")
    is_hot_key = F.col("id") % 3 == 0
    source = F.lit("EC").alias("src")
    doc_number = F.when(is_hot_key, 0).otherwise(row_id % 50_000)
    line_number = F.when(is_hot_key, row_id % positions).otherwise(row_id)
    items = spark.range(0, 600_000, 1, 24).select(
        doc_number.alias("vbeln"), source, line_number.alias("posnr")
    )
    assert_rows(hot_keys(items.select("vbeln")).select("_hot"), [(0,)])
    lines = join_billing_lines(
        items, spark.range(50_000).select(row_id.alias("vbeln"), source)
    )
    assert largest_task_share(lines) < 0.2
    assert lines.count() == distinct_lines
