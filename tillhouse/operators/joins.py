"""Joins that add attributes to facts without dropping or duplicating rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, all_not_null, as_column
from tillhouse.functions.dates import month_start
from tillhouse.operators.shapes import union_by_name
from tillhouse.session import (
    INPUT_BYTES_PER_PARTITION,
    get_broadcast_threshold,
    get_input_bytes,
    get_shuffle_partitions,
)
from tillhouse.storage.scratch import materialize

# Shared column names, or a mapping from each dimension key column to the fact expression it must equal.
JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]

NULL_KEY_SALT_BUCKETS = 1 << 20
MAX_MASTER_BYTES = 10 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the DataFrame's total input size is within the session's broadcast threshold.

    Input size bounds a DataFrame that has no more rows than its inputs, such as one deduplicated by key.
    Spark's own estimate multiplies the sizes of joined inputs, so it misses small derived lookup tables.
    """
    return get_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast`; otherwise leave the DataFrame to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def as_master(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to master data within `MAX_MASTER_BYTES`, even if automatic broadcasts are disabled.

    Tables such as countries or sign rules have so few keys that a shuffle would send all facts to a few tasks.
    """
    return F.broadcast(rows) if get_input_bytes(rows) <= MAX_MASTER_BYTES else rows


def materialize_dimension(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension that is usually far smaller than its inputs, so the broadcast check uses its actual size.

    Adaptive query execution (AQE) would find that size too, but only after shuffling the facts.
    """
    return dimension if fits_broadcast(dimension) else materialize(dimension)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    *,
    spread: Sequence[str] = (),
    hot: DataFrame | None = None,
    how: str = "left",
    hashed: bool = False,
) -> DataFrame:
    """Add the non-key columns of a dimension that has one row per key. Null keys never match.

    A dimension within the broadcast threshold is broadcast. A larger one is shuffle-joined on the keys
    and a salt. Facts with a null key, or whose first key is in `hot` (see `hot_keys`), are salted by the
    `spread` columns to avoid a skewed partition. The salt also forces a separate exchange on both sides,
    without which AQE can't split other skewed keys when the dimension comes directly from an aggregation.

    `hashed` is for dimensions that grow with the facts. It uses a shuffle hash join to avoid sorting the
    facts, provided that the dimension's partitions are small enough for a hash table.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    dimension = dimension.withColumnsRenamed(key_aliases)
    conditions = [
        as_column(value) == F.col(key_aliases[name])
        for name, value in join_keys.items()
    ]
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), conditions, how).drop(
            *key_aliases.values()
        )
    # Non-skewed keys all get salt 0. It is computed because Spark would drop a literal from the join keys.
    salt_buckets = F.lit(1)
    dimension_salt = F.pmod(F.hash(*key_aliases.values()), 1)
    temp_columns = list(key_aliases.values())
    if hot is not None:
        first_key = next(iter(join_keys))
        salt_buckets = F.coalesce("_lanes", salt_buckets)
        dimension_salt = F.col("_lane")
        facts = lookup(facts, hot, {"_hot": join_keys[first_key]}, spread=spread)
        dimension = lookup(dimension, hot, {"_hot": key_aliases[first_key]})
        dimension = dimension.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        ).drop("_lanes")
        temp_columns += ["_lanes", "_lane"]
    salt_buckets = F.when(all_not_null(*join_keys.values()), salt_buckets).otherwise(
        NULL_KEY_SALT_BUCKETS
    )
    conditions.append(
        F.pmod(F.hash(*(spread or join_keys.values())), salt_buckets) == dimension_salt
    )
    if hashed and get_input_bytes(
        dimension
    ) <= INPUT_BYTES_PER_PARTITION * get_shuffle_partitions(facts.sparkSession):
        dimension = dimension.hint("shuffle_hash")
    return facts.join(dimension, conditions, how).drop(*temp_columns)


@dataclass(frozen=True)
class Series:
    """A measure that varies by day, month or country: `rows` has one `value` per key and `point`.

    Each fact gets the value whose `point` equals the fact's `at` expression.
    """

    rows: DataFrame
    point: ColumnOrName
    value: str
    at: ColumnOrName


def lookup_with_series(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, Series],
    *,
    spread: Sequence[str] = (),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup` and add a column for each series in the same join, so the facts are shuffled only once.

    Each series is collected into one map per key, including keys missing from the dimension. A map has
    one entry per point, so its size is bounded by the calendar regardless of key frequency.
    """
    if series:
        entries = (
            spec.rows.filter(F.isnotnull(spec.point)).select(
                *keys, F.struct(spec.point, spec.value).alias(name)
            )
            for name, spec in series.items()
        )
        attributes = (
            F.max(name).alias(name) for name in dimension.columns if name not in keys
        )
        maps = (F.map_from_entries(F.collect_list(name)).alias(name) for name in series)
        dimension = (
            union_by_name(dimension, *entries).groupBy(*keys).agg(*attributes, *maps)
        )
    values = {
        name: F.try_element_at(name, as_column(spec.at))
        for name, spec in series.items()
    }
    return lookup(
        facts, dimension, keys, spread=spread, hot=hot, hashed=True
    ).withColumns(values)


def lookup_roles(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, ColumnOrName],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join a role-playing dimension once per role, on `key` and `scope`. Added columns are named `<role>_<column>`."""
    attributes = [name for name in dimension.columns if name not in (key, *scope)]
    for role, fact_key in roles.items():
        role_dimension = dimension.withColumnsRenamed(
            {name: f"{role}_{name}" for name in attributes}
        )
        facts = lookup(
            facts, role_dimension, {key: fact_key, **{name: name for name in scope}}
        )
    return facts


def flag_members(
    facts: DataFrame,
    members: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column indicating whether the fact's key exists in `members`, which may have duplicate keys."""
    keys = members.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup(facts, keys, on, spread=spread).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(F.col(name).alias(f"_key_{name}") for name in keys)
    ).distinct()
    return rows.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys],
        how,
    )


def not_in(
    rows: DataFrame, column: str, other: DataFrame, other_column: str
) -> DataFrame:
    """Apply SQL's NOT IN without the unconditional broadcast that Spark plans for it.

    If `other` is empty, all rows are kept. Otherwise rows with a null value are dropped, and any null in
    `other_column` makes the result empty.
    """
    values = other.select(F.col(other_column).alias(column))
    has_null = values.agg(F.bool_or(F.isnull(column))).scalar()
    passes_null_check = F.when(has_null.isNull(), True).otherwise(
        ~has_null & F.isnotnull(column)
    )
    return (
        rows.filter(passes_null_check)
        .join(values.distinct(), column, "left_anti")
        .select(*rows.columns)
    )


def lookup_as_of(
    facts: DataFrame,
    history: DataFrame,
    on: Mapping[str, str],
    fact_date: str,
    valid_from: str,
) -> DataFrame:
    """Join each fact to the latest `history` row on or before the fact's date.

    `history` has one row per key and date. Each row is exploded into every month in which it is valid,
    so a fact is compared with at most 31 candidates. Dates after a key's last row use that row's month.
    """
    key_aliases = {name: f"_key_{name}" for name in on}
    history = history.filter(F.isnotnull(valid_from))
    latest_dates = history.groupBy(*on).agg(F.max(valid_from).alias("_last"))
    valid_to = F.date_sub(
        F.lead(valid_from).over(Window.partitionBy(*on).orderBy(valid_from)), 1
    )
    months = F.sequence(
        month_start(valid_from), month_start("_until"), F.expr("interval 1 month")
    )
    periods = (
        history.withColumn("_until", F.coalesce(valid_to, valid_from))
        .withColumn("_month", F.explode(months))
        .withColumnsRenamed(key_aliases)
    )
    as_of_date = F.when(F.col(fact_date) > F.col("_last"), F.col("_last")).otherwise(
        F.col(fact_date)
    )
    conditions = [F.col(name) == F.col(key_aliases[key]) for key, name in on.items()]
    conditions += [
        month_start(as_of_date) == F.col("_month"),
        as_of_date.between(F.col(valid_from), F.col("_until")),
    ]
    joined = lookup(facts, latest_dates, on).join(
        broadcast_if_small(periods), conditions, "left"
    )
    return joined.drop("_last", "_until", "_month", *key_aliases.values())
