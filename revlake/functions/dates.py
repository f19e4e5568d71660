"""Date helpers for ages, lookback windows and calendar months."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, floor, last_day, lit, make_date

from revlake.functions import ColumnOrName, as_column

RECENT_DAYS = 90


def age_in_days(day: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from `day` to `as_of`, negative if `day` is later."""
    return datediff(lit(as_of), day).cast("long")


def is_recent(
    day: ColumnOrName, as_of: date | Column, lookback_days: int = RECENT_DAYS
) -> Column:
    """Check whether `day` is within the window of `lookback_days` days ending on `as_of` (inclusive)."""
    return age_in_days(day, as_of).between(0, lookback_days - 1)


def month_of(day: ColumnOrName) -> Column:
    """Convert a date to a sequential month index, so that months can be subtracted and enumerated."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(month: ColumnOrName) -> Column:
    """Return the last day of the month for a `month_of` index."""
    month = as_column(month)
    return last_day(make_date(floor(month / 12), month % 12 + 1, lit(1)))


def closed_months(as_of: date, count: int) -> range:
    """Return the indexes of the `count` months preceding the month of `as_of`."""
    current_month = as_of.year * 12 + as_of.month - 1
    return range(current_month - count, current_month)


def shift_months(day: date, months: int) -> date:
    """Shift a date by `months` months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
