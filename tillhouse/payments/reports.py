"""Shared constants and column expressions for card gateway reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values
from tillhouse.functions.money import null_as_zero, parse_amount
from tillhouse.functions.text import NULL_TEXT

# Transaction types.
SALE = "SALE"
VOID = "VOID"
REFUND = "REFUND"

# Transaction statuses.
APPROVED = "APPROVAL"
DECLINED = "DECLINED"
INITIALIZED = "INITIALIZED"


def charged_amount() -> Column:
    """Return a report's net amount plus tax, treating unparseable amounts as 0."""
    return null_as_zero(parse_amount("subtotal_iva")) + null_as_zero(
        parse_amount("iva_value")
    )


def is_ticket(column: str) -> Column:
    """Test whether the column contains a ticket number rather than a placeholder."""
    return ~F.col(column).isin("", NULL_TEXT)


def is_decided_sale() -> Column:
    """Test whether a report is an approved or declined sale with a non-null timestamp."""
    is_decided = has_values(
        {"transaction_type": [SALE], "transaction_status": [APPROVED, DECLINED]}
    )
    return is_decided & F.isnotnull("created")
