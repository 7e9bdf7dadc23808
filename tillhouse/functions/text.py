"""Helpers for the blanks and placeholders that source systems use for missing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# The card gateway's placeholder for null.
NULL_TEXT = "NULL"

# The mart's code and label for unknown values.
UNDEFINED_CODE = "ND"
UNDEFINED_LABEL = "NO DEFINIDO"


def null_if(text: ColumnOrName, *placeholders: str) -> Column:
    """Return the string, or null if it exactly matches one of the placeholders."""
    text = as_column(text)
    return F.when(~text.isin(*placeholders), text)


def null_if_blank(text: ColumnOrName) -> Column:
    """Return null if the string is empty, all spaces or the gateway's placeholder. Other values stay untrimmed."""
    return F.when(F.trim(text) != "", null_if(text, NULL_TEXT))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Spaces count as content."""
    return as_column(text) != ""
