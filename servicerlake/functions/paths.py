"""Facts taken from object paths: file names, digit runs, copy suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Text up to (not including) the last '/' of a path; '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def first_digit_run(text: Column) -> Column:
    """The first maximal run of digits in ``text``; null when there is none."""
    return F.nullif(F.regexp_extract(text, r"([0-9]+)", 1), F.lit(""))


def strip_copy_suffix(name: Column) -> Column:
    """Remove a trailing copy marker such as ' (2)'."""
    return F.regexp_replace(name, r" \([0-9]+\)$", "")


def strip_extension(name: Column) -> Column:
    """Remove the last '.ext' of a file name."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def under_prefix(path: Column, *prefixes: str) -> Column:
    """True when ``path`` starts with one of ``prefixes`` (case-sensitive)."""
    cond = None
    for p in prefixes:
        c = path.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def file_stem(key: str | None) -> str:
    """``key`` as a file name that no other key shares.

    Characters other than ASCII letters, digits and '-' become '_' and their
    UTF-8 bytes in hex; a null key is '_none'.
    """
    if key is None:
        return "_none"
    return "".join(ch if ch.isascii() and (ch.isalnum() or ch == "-") else "".join(f"_{b:02x}" for b in ch.encode())
                   for ch in key)
