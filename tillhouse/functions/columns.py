"""Small helpers for writing column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(*values: ColumnOrName) -> Column:
    """Check that none of the values is null."""
    return all_of(F.isnotnull(value) for value in values)


def has_values(allowed: Mapping[str, Sequence]) -> Column:
    """Check that every listed column has one of its allowed values."""
    return all_of(F.col(name).isin(list(values)) for name, values in allowed.items())


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))
