"""Timestamp expressions for wall-clock (zone-less) timestamps."""

from pyspark.sql import Column, functions as F


def interval_seconds(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def round_to_second(c: Column) -> Column:
    """Round a timestamp to the nearest whole second, halves up."""
    # Only interval arithmetic on the wall-clock time: truncating would pass
    # through the session time zone and shift times in its daylight-saving gap.
    later = c.cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(0.5))
    seconds = F.date_part(F.lit("SECOND"), later)
    return later - F.make_dt_interval(secs=seconds - F.floor(seconds))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down (negative when end comes first)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
