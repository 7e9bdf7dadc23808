"""Exact arithmetic on amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# Output types.
MONEY_TYPE = "decimal(28,2)"
QUANTITY_TYPE = "decimal(28,3)"
PRECISE_MONEY_TYPE = "decimal(28,7)"

# Intermediate types for line-level measures. Spark shuffles decimals with a precision of up to 18 as longs.
# Quantities use an even lower precision, so that multiplying by a unit cost loses no scale.
LINE_MONEY_TYPE = "decimal(18,2)"
LINE_QUANTITY_TYPE = "decimal(14,3)"

AMOUNT_PATTERN = r"^ *-?[0-9]{1,13}(\.[0-9]{1,2})? *\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with '.' as the decimal separator. Return null for other formats, such as '12,50'."""
    return F.when(
        F.rlike(text, F.lit(AMOUNT_PATTERN)), F.trim(text).try_cast("decimal(15,2)")
    )


def null_as_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, result_type: str = MONEY_TYPE) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return null_as_zero(F.sum(value)).cast(result_type)


def zero_as_one(divisor: ColumnOrName) -> Column:
    """Replace a zero divisor with 1, so that a zero-quantity line counts as one unit."""
    divisor = as_column(divisor)
    return F.when(divisor == 0, 1).otherwise(divisor)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Divide decimals and round ties away from zero, returning null for a zero denominator."""
    return F.round(F.try_divide(numerator, denominator), scale)


def prorate(
    amount: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Prorate an amount by weight/total_weight, rounded half up to cents. `total_weight` must be positive.

    The product's precision is so high that decimal division would lose scale, so use integer division in thousandths.
    """
    thousandths = F.call_function(
        "div", as_column(amount) * as_column(weight) * 1000, as_column(total_weight)
    )
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2)


def truncate(value: ColumnOrName, scale: int = 0) -> Column:
    """Truncate a decimal toward zero."""
    value = as_column(value)
    return F.when(value < 0, F.ceil(value, scale)).otherwise(F.floor(value, scale))
