"""Date and time expressions. Results don't depend on the session's time zone or ANSI mode."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from tillhouse.functions.columns import ColumnOrName, as_column, named
from tillhouse.settings import DateWindow

# The ERP's sentinel string for an unset date, and the date it maps to in the mart.
UNSET_DATE_TEXT = "00000000"
UNSET_DATE = date(1900, 1, 1)

SECONDS_PER_DAY = 86_400


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return F.lit(value.isoformat()).cast("date")


def erp_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd string. Return null unless it is eight digits forming a valid date."""
    iso = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(F.rlike(text, F.lit(r"^(?!0000)[0-9]{8}\z")), iso.try_cast("date"))


def erp_date_or_unset(text: ColumnOrName) -> Column:
    """Parse like `erp_date`, but map the unset date sentinel to 1900-01-01."""
    return F.when(
        as_column(text) == UNSET_DATE_TEXT, date_literal(UNSET_DATE)
    ).otherwise(erp_date(text))


def format_erp_date(value: ColumnOrName) -> Column:
    """Format a date as a yyyyMMdd string."""
    return F.replace(as_column(value).cast("string"), F.lit("-"))


def parse_numeric_date(number: ColumnOrName) -> Column:
    """Parse a date stored as a yyyyMMdd number."""
    number = as_column(number)
    return F.when(
        number.between(0, 99_999_999), erp_date(F.lpad(number.cast("string"), 8, "0"))
    )


def format_erp_time(text: ColumnOrName) -> Column:
    """Reformat HHmmss as HH:mm:ss by position, without validating the digits."""
    colon = F.lit(":")
    return F.concat(
        F.substring(text, 1, 2),
        colon,
        F.substring(text, 3, 2),
        colon,
        F.substring(text, 5, 2),
    )


def time_bucket(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def format_time_at_offset(instant: ColumnOrName, offset_hours: int = 0) -> Column:
    """Format a timestamp as HH:mm:ss in a time zone `offset_hours` ahead of UTC."""
    seconds = F.pmod(
        F.unix_seconds(instant) + offset_hours * 3600, F.lit(SECONDS_PER_DAY)
    )
    hhmmss = (
        F.floor(seconds / 3600) * 10_000
        + F.floor(seconds % 3600 / 60) * 100
        + seconds % 60
    )
    return format_erp_time(F.lpad(hhmmss.cast("string"), 6, "0"))


def month_start(value: ColumnOrName) -> Column:
    return F.trunc(value, "month")


def column_as_date(df: DataFrame, column: str) -> Column:
    """Convert a date, timestamp or yyyyMMdd string column to a date."""
    converters = {
        DateType(): as_column,
        TimestampType(): utc_date,
        StringType(): erp_date,
    }
    if column not in df.columns or df.schema[column].dataType not in converters:
        raise ValueError(
            f"{column!r} is not a column of dates, timestamps or yyyyMMdd text"
        )
    return converters[df.schema[column].dataType](named(column))


def in_date_window(value: ColumnOrName, window: DateWindow) -> Column:
    return as_column(value).between(
        date_literal(window.start), date_literal(window.end)
    )


def erp_text_in_window(text: ColumnOrName, window: DateWindow) -> Column:
    """Check that a string sorts between the window's yyyyMMdd bounds, without validating it as a date."""
    start, end = (
        bound.isoformat().replace("-", "") for bound in (window.start, window.end)
    )
    return as_column(text).between(start, end)


def erp_date_in_window(text: ColumnOrName, window: DateWindow) -> Column:
    """Check that a yyyyMMdd string is a valid date in the window. Comparing strings allows predicate pushdown."""
    return erp_text_in_window(text, window) & erp_date(text).isNotNull()


def date_column_in_window(df: DataFrame, column: str, window: DateWindow) -> Column:
    """Check that a column of any type supported by `column_as_date` falls in the window."""
    if dict(df.dtypes).get(column) == "string":
        return erp_date_in_window(named(column), window)
    return in_date_window(column_as_date(df, column), window)
