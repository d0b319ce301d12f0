"""Untyped records as arrays of fields: split from landed lines, and written so that any
separator can stand in a value.

Landed lines quote loosely: a field that opens with a double quote may hold separators, and ends at
the next double quote before a separator or the line's end. Such lines can't say everything, for
instance a value that holds a quote and then a separator. Copies therefore double each quote within
a quoted field, as common CSV does, and come back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.records import col, strip_one_cr, unquote_or_null


def _one(sep: str) -> str:
    """The separator as it stands in a regular expression."""
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError("the separator must be one character, and no double quote or line end")
    return "\\x{%x}" % ord(sep)


def _tokens(record: Column, sep: str, quoted: str) -> Column:
    # With a separator in front, every field is matched with the one before it, never empty.
    s = _one(sep)
    return F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f"{s}({quoted}(?={s}|\\z)|[^{s}]*)"), 1)


def landed_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a landed line, however many. One trailing carriage return is removed, quotes
    around a field go, and an empty field is null. All else is kept as it is."""
    return F.transform(_tokens(strip_one_cr(line), sep, '"(?s:.*?)"'), unquote_or_null)


def copied_fields(line: Column | str, sep: str) -> Column:
    """The fields that ``joined_fields`` has written."""
    def value(field: Column) -> Column:
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(_tokens(col(line), sep, '"(?:[^"]++|"")*+"'), value)


def joined_fields(fields: Column | str, sep: str) -> Column:
    """One line of the fields of a record. A field is quoted if it holds a double quote, a
    separator or a carriage return. A null field is empty; a record of a single null field is a
    pair of quotes, as an empty line would be none."""
    _one(sep)

    def text(field: Column) -> Column:
        special = field.contains('"') | field.contains(sep) | field.contains("\r")
        return F.when(special, F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(
            F.coalesce(field, F.lit("")))

    line = F.array_join(F.transform(col(fields), text), sep)
    return F.when(line == "", '""').otherwise(line)
