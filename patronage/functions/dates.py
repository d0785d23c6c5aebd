"""Date arithmetic on timezone-naive timestamps. Results do not depend on the session time zone."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_AFTER_HOURS = 48


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is treated as midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_days(since: Column, as_of: date | Column) -> Column:
    """Count calendar days from `since` to `as_of`; any time on the previous day gives 1."""
    until = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    return F.datediff(until.cast("date"), since.cast("date")).cast("long")


def elapsed_days(since: Column, as_of: date | datetime) -> Column:
    """Count whole 24-hour periods from `since` to `as_of`, rounding down."""

    def time_of_day(timestamp: Column) -> Column:
        return timestamp.cast("timestamp_ntz") - timestamp.cast("date").cast(
            "timestamp_ntz"
        )

    return calendar_days(since, as_of) - (
        time_of_day(since) > time_of_day(timestamp_literal(as_of))
    ).cast("long")


def month_start(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def purchased_by(day: date) -> Column:
    """Match purchases made on or before `day`, in a form that supports predicate pushdown."""
    return F.col("purchase_date") < timestamp_literal(day + timedelta(days=1))


def purchased_within(start: date, end: date) -> Column:
    """Match purchases made between `start` and `end`, inclusive."""
    return (F.col("purchase_date") >= timestamp_literal(start)) & purchased_by(end)


def is_late_arriving() -> Column:
    """Check whether a ledger row was loaded more than `LATE_AFTER_HOURS` after its purchase."""
    return F.col("loaded_at") > F.col("purchase_date") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month, from the month of `start` through the month of `end`."""
    months = [
        divmod(index, 12)
        for index in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    ]
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]
