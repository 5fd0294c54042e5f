"""Time expressions. All times are epoch milliseconds (BIGINT) unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest 64-bit value: the watermark at end of input, which fires every window.
END_OF_INPUT_WATERMARK = 9223372036854775807


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated."""
    return F.unix_millis(ts)


def window_start(t: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``t``: t - pmod(t - offset, size)."""
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def window_end(t: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Exclusive end of the tumbling window holding ``t``."""
    return window_start(t, size_ms, offset_ms) + F.lit(size_ms)


def last_end_reached(watermark: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Greatest window end E (aligned to size and offset) with E - 1 <= watermark.

    A window fires once the watermark reaches its end - 1, so this is the
    newest boundary a given watermark has closed.
    """
    return window_start(watermark + F.lit(1), size_ms, offset_ms)


def bounded_watermark(max_event_ms: Column, delay_ms: int) -> Column:
    """Watermark for a given greatest event time and allowed disorder."""
    return max_event_ms - F.lit(delay_ms) - F.lit(1)
