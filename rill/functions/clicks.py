"""Click expressions: parsing ``user,url,millis`` lines and formatting events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field that is an optional sign followed by ASCII digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def format_event(user: Column, url: Column, timestamp: Column) -> Column:
    """``Event{user='U', url='R', timestamp=T}``; nulls print as ``null``."""
    return F.concat(
        F.lit("Event{user='"), _or_null(user),
        F.lit("', url='"), _or_null(url),
        F.lit("', timestamp="), _or_null(timestamp.cast("string")),
        F.lit("}"),
    )


def click_fields(value: Column) -> Column:
    """The comma-separated fields of a click line, trailing empty fields dropped."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def click_line_reason(value: Column) -> Column:
    """Why a click line cannot be parsed, or null when it parses.

    ``null_value`` for a tombstone, ``too_few_fields`` when fewer than three
    fields remain after trailing empty fields are dropped, ``bad_number`` when
    the third field is not a signed 64-bit integer in plain ASCII digits.
    """
    fields = click_fields(value)
    third = F.try_element_at(fields, F.lit(3))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~third.rlike(SIGNED_DIGITS) | third.try_cast("long").isNull(), F.lit("bad_number"))
    )


def click_user(value: Column) -> Column:
    """Field 1, or null when the line has no such field."""
    return F.try_element_at(click_fields(value), F.lit(1))


def click_url(value: Column) -> Column:
    """Field 2, or null when the line has no such field."""
    return F.try_element_at(click_fields(value), F.lit(2))


def click_millis(value: Column) -> Column:
    """Field 3 as a long, or null when it is missing or not a 64-bit integer."""
    return F.try_element_at(click_fields(value), F.lit(3)).try_cast("long")
