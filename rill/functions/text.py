"""Text expressions: tokenising lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Split a line on the single space character U+0020 into an array of tokens.

    Leading and inner empty tokens are kept, trailing empty ones dropped; an
    empty line gives one empty token and a line of only spaces gives none.
    Nothing else is normalised: tabs, punctuation, case and Unicode form stay
    inside the tokens.
    """
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
