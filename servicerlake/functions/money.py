"""Money and percent text: parsing report cells and formatting for delivery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_number(text: Column) -> Column:
    """A plain decimal number as double, or null.

    Only digits, a sign, a point and an exponent are accepted: 'nan', 'Infinity'
    and '5d' are text, although a cast would read them as numbers.
    """
    t = F.trim(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def parse_money(text: Column) -> Column:
    """'$1,234.50' -> 1234.5; every character but digits, '.' and '-' is dropped; sign kept."""
    return parse_number(F.regexp_replace(text, r"[^0-9.\-]", ""))


def parse_percent(text: Column) -> Column:
    """'10.360%' -> 0.1036; text without '%' is read as the fraction itself."""
    t = F.trim(text)
    return (
        F.when(t.endswith("%"), parse_number(F.regexp_replace(t, "%$", "")) / 100)
        .otherwise(parse_number(t))
    )


def format_money(value: Column) -> Column:
    """'$' and the value rounded half-even to 2 places with thousands separators; '$-1,234.50'."""
    return F.when(value.isNotNull(), F.concat(F.lit("$"), F.format_number(value, 2)))


def format_percent(fraction: Column) -> Column:
    """A fraction times 100, rounded half-even to 2 places, then '%': 0.10355 -> '10.36%'."""
    return F.when(fraction.isNotNull(), F.concat(F.format_number(fraction * 100, 2), F.lit("%")))


def percent_text(value: Column, mode: str = "times_100") -> Column:
    """Percent text in the forms the reports use.

    * ``as_is``            - the value with 2 places and '%' (for values already in percent)
    * ``times_100``        - the fraction times 100 with 2 places: 0.10355 -> '10.36%'
    * ``rounded``          - times 100, rounded half-even to a whole number, unpadded: 0.295 -> '30%'
    * ``truncated``        - times 100, cut (not rounded) to a whole number in decimal: 0.29 -> '29%'

    Truncation goes through a decimal so that 0.29 does not become 28.
    """
    if mode == "as_is":
        body = F.format_number(value, 2)
    elif mode == "times_100":
        body = F.format_number(value * 100, 2)
    elif mode == "rounded":
        body = F.bround(value * 100, 0).cast("long").cast("string")
    elif mode == "truncated":
        scaled = value.cast("string").cast("decimal(38,12)") * 100
        body = F.when(scaled < 0, F.ceil(scaled)).otherwise(F.floor(scaled)).cast("long").cast("string")
    else:
        raise ValueError(f"unknown percent form {mode!r}")
    return F.when(value.isNotNull(), F.concat(body, F.lit("%")))
