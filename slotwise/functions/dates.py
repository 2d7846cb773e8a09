"""Calendar expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(column: str) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def utc_week(column: str) -> Column:
    """Monday (UTC) of the week that holds a timestamp."""
    day = utc_day(column)
    return F.date_sub(day, F.weekday(day))
