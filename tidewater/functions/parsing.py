"""Strict parsing of ``id,ts,vc`` reading records.

A record is valid when, split on commas, it has at least three fields, the
second is an optional sign and ASCII digits that fit a signed 64-bit integer,
and the third the same fitting a signed 32-bit integer. Nothing is trimmed:
a space, a decimal point or a trailing CR makes a field invalid. The first
field is the sensor id, verbatim. Fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits, to the absolute end of the text (\z, so a
# trailing line terminator does not match as it would with $).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

REASON_NULL = "null line"
REASON_FIELDS = "fewer than 3 fields"
REASON_TS = "ts is not a 64-bit integer"
REASON_VC = "vc is not a 32-bit integer"


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` if it is sign-and-digits and in range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_reading(text: Column) -> Column:
    """``struct(id, ts_ms, vc, reason)``; ``reason`` is null exactly for valid records."""
    parts = F.split(text, ",", -1)
    ts = strict_integer(F.get(parts, 1), "bigint")
    vc = strict_integer(F.get(parts, 2), "int")
    reason = (
        F.when(text.isNull(), F.lit(REASON_NULL))
        .when(F.size(parts) < 3, F.lit(REASON_FIELDS))
        .when(ts.isNull(), F.lit(REASON_TS))
        .when(vc.isNull(), F.lit(REASON_VC))
    )
    return F.struct(
        F.get(parts, 0).alias("id"), ts.alias("ts_ms"), vc.alias("vc"), reason.alias("reason")
    )
