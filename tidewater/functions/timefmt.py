"""UTC time text from epoch milliseconds, independent of the session time zone.

The calendar date comes from ``date_from_unix_date`` and the time of day from
integer arithmetic, so the text never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (an instant), truncating microseconds."""
    return F.unix_millis(ts)


def _floor_div(x: Column, d: int) -> Column:
    # Exact floor division for negative values too: subtract the non-negative remainder first.
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def utc_date_text(ms: Column) -> Column:
    return F.date_from_unix_date(_floor_div(ms, MS_PER_DAY).cast("int")).cast("string")


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_hour_bucket(ms: Column) -> Column:
    """``yyyy-MM-dd HH`` of an epoch-millisecond instant, in UTC."""
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hour = F.call_function("div", of_day, F.lit(3_600_000))
    return F.concat(utc_date_text(ms), F.lit(" "), _two(hour))


def utc_millis_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of an epoch-millisecond instant, in UTC."""
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hour = F.call_function("div", of_day, F.lit(3_600_000))
    minute = F.pmod(F.call_function("div", of_day, F.lit(60_000)), F.lit(60))
    second = F.pmod(F.call_function("div", of_day, F.lit(1_000)), F.lit(60))
    milli = F.pmod(of_day, F.lit(1_000))
    return F.concat(
        utc_date_text(ms), F.lit(" "), _two(hour), F.lit(":"), _two(minute), F.lit(":"),
        _two(second), F.lit("."), F.lpad(milli.cast("string"), 3, "0"),
    )
