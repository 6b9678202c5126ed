"""Date arithmetic for follow-up windows and ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_rolling_over(day: Column | str, months: Column | int) -> Column:
    """Add months to a date, rolling over into the next month if the target month is too short.

    29 February plus twelve months is 1 March, whereas ``add_months`` returns 28 February.
    """
    return F.date_add(
        F.add_months(F.trunc(day, "month"), months), F.dayofmonth(day) - 1
    )


def _date_to_int(day: Column | str) -> Column:
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def completed_years(birth: Column | str, day: Column | str) -> Column:
    """Return age in whole calendar years, negative if ``birth`` is a year or more after ``day``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    return ((_date_to_int(day) - _date_to_int(birth)) / 10000).cast("int")


def years_of_365_days(birth: Column | str, day: Column | str) -> Column:
    """Return fractional age in 365-day years, which reaches 65 about 16 days early."""
    return F.datediff(day, birth) / 365


def first_day_after(dates: Column | str, start_date: Column) -> Column:
    """Return the earliest date in an array that is strictly after ``start_date``, or null."""
    return F.array_min(F.filter(dates, lambda day: day > start_date))
