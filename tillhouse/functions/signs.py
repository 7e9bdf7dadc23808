"""The ERP's three sign conventions for amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# The debit/credit indicator of a credit posting or a goods issue.
CREDIT = "H"

# The document class whose values are always multiplied by the rule's sign.
REVERSING_CLASS = "N"


def negate_credits(value: ColumnOrName, indicator: ColumnOrName = "shkzg") -> Column:
    """Negate credit postings."""
    value = as_column(value)
    return F.when(as_column(indicator) == CREDIT, -value).otherwise(value)


def force_sign(value: ColumnOrName, sign: ColumnOrName) -> Column:
    """Apply the rule's sign to the absolute value. A null sign (no rule) is positive; a sign of 0 returns 0."""
    sign, magnitude = as_column(sign), F.abs(value)
    return F.when(sign == 0, 0).when(sign < 0, -magnitude).otherwise(magnitude)


def multiply_sign(
    value: ColumnOrName,
    sign: ColumnOrName,
    document_class: ColumnOrName,
    reference: ColumnOrName | None = None,
) -> Column:
    """Multiply by the rule's sign, unless a credit is already stored as negative.

    `reference` is the column used to detect the stored sign. It defaults to `value`.
    """
    value, sign = as_column(value), as_column(sign)
    reference = value if reference is None else as_column(reference)
    already_negative = (
        (sign < 0)
        & (reference < 0)
        & ~as_column(document_class).eqNullSafe(REVERSING_CLASS)
    )
    return F.when(already_negative, value).otherwise(value * sign)
