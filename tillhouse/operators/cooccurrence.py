"""Exact co-occurrence counts for frequent item pairs, without enumerating all pairs in very large baskets.

Three optimizations keep the work close to the output size:

* Support pruning: an item in fewer than `min_baskets` baskets can't be in a frequent pair and is dropped first.
* Prefix filtering: each item's `min_baskets - 1` largest baskets above the size threshold are excluded from
  candidate generation. A frequent pair shares more baskets than that, so it is still found in the smallest
  of them. Excluded baskets are only probed for the pairs found elsewhere.
* Tiling: each remaining large basket is split into tiles, which bounds its work per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import flag_members, lookup
from tillhouse.operators.picks import top_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.storage.scratch import materialize, materialize_and_count

TILE_SIDE = 256


def frequent_pairs(
    basket_items: DataFrame,
    scope: Sequence[str],
    min_baskets: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets within a scope.

    `basket_items` has one row per scope, basket and item and is read several times. The result has item_a
    < item_b, their co-occurrence count as `together`, and each item's basket count as baskets_a and
    baskets_b. A basket with more than `tile_side` items is large; this threshold doesn't affect the result.
    """
    item_counts = basket_items.groupBy("item", *scope).agg(
        F.count("*").alias("baskets")
    )
    frequent_items = materialize(item_counts.filter(F.col("baskets") >= min_baskets))
    basket_sizes = basket_items.groupBy("basket", *scope).agg(
        F.count("*").alias("size")
    )
    large_baskets, large_basket_count = materialize_and_count(
        basket_sizes.filter(F.col("size") > tile_side)
    )
    members = lookup(
        basket_items, frequent_items.drop("baskets"), ["item", *scope], how="inner"
    )
    members = lookup(members, large_baskets, ["basket", *scope])

    if large_basket_count and min_baskets > 1:
        pairs = _count_pairs_with_prefix_filter(
            materialize(members), scope, min_baskets, tile_side
        )
    else:
        pairs = _count_pairs_in_tiles(members, scope, tile_side)
    pairs = pairs.filter(F.col("together") >= min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs,
            _add_side_suffix(frequent_items, side, "item", "baskets"),
            [f"item_{side}", *scope],
        )
    return pairs


def _add_side_suffix(df: DataFrame, side: str, *names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in names})


def _count_pairs_in_tiles(
    members: DataFrame, scope: Sequence[str], tile_side: int
) -> DataFrame:
    """Count item co-occurrences with a tiled self-join. A basket that isn't large is a single tile."""
    strip_count = F.coalesce(F.ceil(F.col("size") / tile_side), F.lit(1))
    item_strip = F.pmod(F.xxhash64("item"), strip_count)
    tiled = members.select(
        *scope,
        "basket",
        "item",
        item_strip.alias("own"),
        F.explode(F.sequence(F.lit(0), strip_count - 1)).alias("other"),
    )
    left = tiled.withColumnsRenamed(
        {"item": "item_a", "own": "strip_a", "other": "strip_b"}
    )
    right = tiled.withColumnsRenamed(
        {"item": "item_b", "own": "strip_b", "other": "strip_a"}
    )
    # Force a sort-merge join: a broadcast join would leave all tiles of a basket in the task that read it.
    pairs = left.join(right.hint("merge"), ["basket", *scope, "strip_a", "strip_b"])
    ordered_pairs = pairs.filter(F.col("item_a") < F.col("item_b"))
    return ordered_pairs.groupBy(*scope, "item_a", "item_b").agg(
        F.count("*").alias("together")
    )


def _count_pairs_with_prefix_filter(
    members: DataFrame, scope: Sequence[str], min_baskets: int, tile_side: int
) -> DataFrame:
    """Generate candidate pairs without each item's largest baskets, then add their co-occurrences in those baskets."""
    pair_keys = [*scope, "item_a", "item_b"]
    sort_key = F.struct("size", "basket")
    large_basket_items = members.filter(F.isnotnull("size"))
    largest_baskets = top_per_key(
        large_basket_items,
        ["item", *scope],
        [F.desc("size"), F.desc("basket")],
        min_baskets - 1,
    )
    excluded = materialize(
        largest_baskets.groupBy("item", *scope).agg(
            F.min(sort_key).alias("cut"), F.collect_list("basket").alias("aside")
        )
    )
    prefix_members = lookup(members, excluded.drop("aside"), ["item", *scope]).filter(
        F.isnull("size") | (sort_key < F.col("cut"))
    )
    candidates = _count_pairs_in_tiles(prefix_members, scope, tile_side)
    for side in "ab":
        candidates = lookup(
            candidates,
            _add_side_suffix(excluded, side, "item", "cut", "aside"),
            [f"item_{side}", *scope],
        )

    # Every uncounted co-occurrence is in a basket excluded for the item with the lower cutoff.
    use_a_baskets = F.col("cut_a") <= F.col("cut_b")
    use_b_baskets = F.col("cut_a") > F.col("cut_b")
    candidates = candidates.select(
        *pair_keys,
        "together",
        F.when(use_a_baskets, F.col("aside_a"))
        .when(use_b_baskets, F.col("aside_b"))
        .otherwise(F.array())
        .alias("unseen"),
        F.when(use_a_baskets, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
    )
    viable_pairs = materialize(
        candidates.filter(F.col("together") + F.size("unseen") >= min_baskets)
    )
    probes = viable_pairs.select(
        *pair_keys, "item", F.explode("unseen").alias("basket")
    )
    matches = flag_members(
        probes, large_basket_items, ["item", "basket", *scope], "met"
    ).filter("met")
    partial_counts = union_by_name(
        viable_pairs.select(*pair_keys, "together"),
        matches.select(*pair_keys, F.lit(1).alias("together")),
    )
    return partial_counts.groupBy(*pair_keys).agg(F.sum("together").alias("together"))
