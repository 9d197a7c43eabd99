"""Calendar helpers: Sunday weeks, UTC dates of instants, report titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def week_start(d: Column) -> Column:
    """The Sunday on or before date ``d`` (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone is."""
    secs = F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / 1_000_000).cast("long")
    two = lambda c: F.lpad(c.cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), two(F.floor(secs / 3600)), F.lit(":"),
                    two(F.floor((secs % 3600) / 60)), F.lit(":"), two(secs % 60))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def first_working_day(d: Column) -> Column:
    """First Monday-to-Friday date of the month of ``d`` (no holiday calendar)."""
    first = F.trunc(d, "month")
    dow = F.dayofweek(first)
    return F.when(dow == 7, F.date_add(first, 2)).when(dow == 1, F.date_add(first, 1)).otherwise(first)


def day_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of month: 1st, 2nd, 3rd, 11th, 12th, 13th, 21st."""
    return (
        F.when((day % 100).isin(11, 12, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def title_date(d: Column) -> Column:
    """Report title form of a date, as in 'March 1st, 2024'."""
    day = F.dayofmonth(d)
    return F.concat(
        F.date_format(d, "MMMM"), F.lit(" "), day.cast("string"), day_suffix(day),
        F.lit(", "), F.year(d).cast("string"),
    )


# Formats tried, in order, when a report cell holds a date in an unknown layout.
LENIENT_DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "M/d/yyyy", "MM.dd.yyyy", "dd-MMM-yyyy")


def lenient_date(text: Column, patterns=LENIENT_DATE_PATTERNS) -> Column:
    """The first pattern that parses ``text`` gives the date; null when none does."""
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def ymd_date(year: Column, month: Column, day: Column) -> Column:
    """Date from year, month and day texts (unpadded allowed); null when impossible."""
    ok = year.rlike("^[0-9]{4}$") & month.rlike("^[0-9]{1,2}$") & day.rlike("^[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d"))


def compact_ymd(digits: Column) -> Column:
    """Date from exactly eight digits ``yyyyMMdd``; null when not a real calendar date."""
    return F.when(
        digits.rlike("^[0-9]{8}$"),
        ymd_date(F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)),
    )


def mdy_text(d: Column) -> Column:
    """A date as month-first text ``MM/dd/yyyy``."""
    return F.date_format(d, "MM/dd/yyyy")


def last_date_in(text: Column, form: Column) -> Column:
    """The date written last in ``text`` in the given form, such as 'MM.dd.yyyy', 'M_d_yyyy' or 'MMM yyyy'.

    ``form`` is a column, so every row may have its own.  Forms are made of yyyy, yy, MMM, MM,
    M, dd and d; anything else stands for itself.  A form without a day gives the first of
    the month, an impossible date or none gives null.
    """
    pattern = F.regexp_replace(form, r"([^A-Za-z0-9])", r"\\$1")
    for part, digits in (("yyyy", "[0-9]{4}"), ("yy", "[0-9]{2}"), ("MMM", "[A-Za-z]{3}"), ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}"),
                         ("M", "[0-9]{1,2}"), ("d", "[0-9]{1,2}")):
        pattern = F.replace(pattern, F.lit(part), F.lit(digits))
    found = F.regexp_extract_all(text, F.concat(F.lit("(?<![A-Za-z0-9])("), pattern, F.lit(")(?![A-Za-z0-9])")), F.lit(1))
    return F.call_function("try_to_date", F.element_at(F.when(F.size(found) > 0, found), -1), form)
