"""Tests for operators that reshape, mutate and order rows."""

import random
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows, get_final_plan
from tests.support.frames import create_df
from tillhouse.errors import AmbiguousMatchError, InvalidBatchError
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.months import explode_month_days, find_missing_months
from tillhouse.operators.mutations import (
    delete_where,
    merge_update,
    replace_where,
    update_where,
)
from tillhouse.operators.ordered import (
    find_sequence_gaps,
    explode_sequence,
    with_running_totals,
)
from tillhouse.operators.picks import first_per_key
from tillhouse.operators.shapes import align_to_schema


@pytest.fixture
def pairs(spark):
    return create_df(spark, "k int, v int", [(1, 10), (2, 20), (None, 30)])


def test_align_matches_by_name_and_pads_with_typed_nulls(spark, pairs):
    aligned = align_to_schema(create_df(spark, "v int", [(5,)]), pairs.schema)
    assert aligned.dtypes == pairs.dtypes
    assert_rows(aligned, [(None, 5)])


@pytest.mark.parametrize("columns", ["other int", "v bigint"])
def test_align_rejects_unknown_columns_and_type_mismatches(spark, pairs, columns):
    with pytest.raises(InvalidBatchError):
        align_to_schema(create_df(spark, columns, [(1,)]), pairs.schema)


def test_null_condition_neither_updates_nor_deletes(spark, pairs):
    condition = F.col("k") == 1
    assert_rows(
        update_where(pairs, condition, {"k": F.col("v"), "v": F.col("k")}),
        [(10, 1), (2, 20), (None, 30)],
    )
    assert_rows(delete_where(pairs, condition), [(2, 20), (None, 30)])
    assert_rows(
        replace_where(pairs, condition, create_df(spark, "k int", [(1,)])),
        [(1, None), (2, 20), (None, 30)],
    )


def test_merge_updates_only_matched_rows(spark, pairs):
    source = create_df(
        spark, "k int, new int", [(1, 11), (2, 22), (3, 33), (None, 44), (None, 55)]
    )
    merged = merge_update(pairs, source, ["k"], F.col("v") != 20, {"v": F.col("new")})
    assert_rows(merged, [(1, 11), (2, 20), (None, 30)])


def test_merge_rejects_duplicate_source_keys(spark, pairs):
    with pytest.raises(AmbiguousMatchError):
        merge_update(
            pairs,
            create_df(spark, "k int, new int", [(1, 1), (1, 2)]),
            ["k"],
            F.lit(True),
            {"v": F.col("new")},
        )


def test_first_per_key_prunes_rows_before_shuffle(spark):
    actual = first_per_key(
        spark.range(100).withColumn("k", F.col("id") % 2), ["k"], [F.desc("id")]
    )
    assert "Partial" in get_final_plan(actual)
    assert_rows(actual, [(99, 1), (98, 0)])


def test_finds_missing_months_and_explodes_them_to_days(spark):
    months = create_df(spark, "month date", [(date(2019, 12, 1),), (date(2020, 3, 1),)])
    missing_months = find_missing_months(months, "month")
    assert_rows(missing_months, [(date(2020, 1, 1),), (date(2020, 2, 1),)])
    assert (
        explode_month_days(missing_months, "month", "day").distinct().count() == 31 + 29
    )


def test_running_totals_carry_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    groups = {
        "big": [rng.choice([7, 7, 7, rng.randrange(100)]) for _ in range(600)],
        "single": [5],
    }
    rows = [
        (group, i, value)
        for group, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = create_df(spark, "g string, id int, v int", rows)
    expected = []
    for group, values in groups.items():
        sorted_ids = sorted(range(len(values)), key=lambda i: -values[i])
        running_totals = accumulate(values[i] for i in sorted_ids)
        expected += [
            (group, i, running_total, sum(values))
            for i, running_total in zip(sorted_ids, running_totals, strict=True)
        ]
    actual = with_running_totals(df, ["g"], [F.desc("v"), "id"], {"v": "v"})
    assert_rows(actual.select("g", "id", "running_v", "total_v"), expected)


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    numbers = [
        0,
        1,
        3,
        2**21 - 1,
        2**21,
        2**22 + 5,
        2**42 - 1,
        2**42,
        2**42 + 2,
        10**18 - 1,
    ]
    df = create_df(
        spark, "g int, n bigint", [(1, number) for number in numbers] + [(2, 2)]
    )
    expected = [
        (1, low + 1, high - 1) for low, high in pairwise(numbers) if high > low + 1
    ]
    assert_rows(find_sequence_gaps(df, ["g"], "n"), expected)


def test_explode_sequence_spans_multiple_arrays(spark):
    exploded = explode_sequence(
        create_df(spark, "n bigint", [(1,), (4096,), (9000,)]), F.col("n"), "i"
    )
    assert_rows(exploded, [(n, i) for n in (1, 4096, 9000) for i in range(1, n + 1)])


@pytest.mark.parametrize(
    ("min_baskets", "tile_side"), [(3, 256), (3, 4), (2, 4), (1, 4), (5, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, tile_side):
    rng = random.Random(min_baskets)
    sizes = [40, 40, 25, 12, 12, 7] + [rng.randint(1, 6) for _ in range(60)]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    item_counts = [
        sum(item == item_id for _, item in basket_items) for item_id in range(45)
    ]
    df = create_df(
        spark,
        "basket int, item int, scope int",
        [(*row, scope) for row in basket_items for scope in (1, 2)],
    )
    actual = frequent_pairs(df, ["scope"], min_baskets, tile_side).filter("scope = 1")
    pair_counts = brute_force.pair_counts(basket_items)
    assert_rows(
        actual.select("item_a", "item_b", "together", "baskets_a", "baskets_b"),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_exploding_oversized_baskets(spark):
    """Two baskets contain every item, so exploding them into pairs would produce 40 billion rows."""
    items = spark.range(200_000).select(
        F.lit(1).alias("scope"), F.col("id").alias("item")
    )
    basket_items = items.withColumn(
        "basket", F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2)))
    )
    assert_rows(
        frequent_pairs(basket_items, ["scope"], 3).groupBy("together").count(),
        [(3, 100_000)],
    )
