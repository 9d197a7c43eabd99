"""Header-repair rules of the servicer feeds, as Column expressions.

Each rule maps a header cell to a column name.  Because they are expressions,
they run on a long table of header cells ``(file, column_pos, name)`` for
thousands of differently laid-out files at once, with nothing collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters, besides letters, digits and '_', that may start a kept header.
KEPT_HEADER_PATTERN = r"^[\p{L}\p{N}_#$!@%&]"


def unnamed_or_raw(raw: Column, column_pos: Column, repeat_no: Column) -> Column:
    """Spreadsheet-reader naming: 'Unnamed: k' for a blank header, '.n' on the n-th repeat."""
    return (
        F.when(raw.isNull() | (raw == ""), F.concat(F.lit("Unnamed: "), (column_pos - 1).cast("string")))
        .when(repeat_no > 0, F.concat(raw, F.lit("."), repeat_no.cast("string")))
        .otherwise(raw)
    )


def sanitized(name: Column) -> Column:
    """'_' before a leading digit; every '.' becomes '_'; spaces stay."""
    return F.regexp_replace(F.regexp_replace(name, r"^([0-9])", "_$1"), r"\.", "_")


def compact(name: Column) -> Column:
    """Spaces and dots removed, then '_' before a leading digit."""
    return F.regexp_replace(F.translate(name, " .", ""), r"^([0-9])", "_$1")


def camel_snake(name: Column) -> Column:
    """Non-alphanumerics removed, '_' before each capital but a first one, lower case."""
    cleaned = F.regexp_replace(name, r"[^a-zA-Z0-9]", "")
    return F.lower(F.regexp_replace(cleaned, r"(?<!^)(?=[A-Z])", "_"))


def snake(name: Column) -> Column:
    """'#' removed, trimmed, each newline and space to '_', lower case: 'Loan #' gives 'loan'."""
    trimmed = F.regexp_replace(F.regexp_replace(name, "#", ""), r"^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, "\n ", "__"))


def is_kept(name: Column) -> Column:
    """A header is kept when it starts with a letter, digit or '_' (any script) or #$!@%&."""
    return F.coalesce(name.rlike(KEPT_HEADER_PATTERN), F.lit(False))
