"""Text templates for readings, partials, alerts and top-N reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


# Record text formats, as the sensor tools print them: readings as
# WaterSensor{id='..', ts=.., vc=..}, partials as MyNum{count=.., value=..}
# or MyData{count=.., timestamp=.., value=..}.


def reading_line(id_: Column, ts_ms: Column, vc: Column) -> Column:
    """``WaterSensor{id='s1', ts=1, vc=1}``; a missing level prints as ``null``."""
    return F.concat(
        F.lit("WaterSensor{id='"), _text_or_null(id_), F.lit("', ts="), _text_or_null(ts_ms),
        F.lit(", vc="), _text_or_null(vc), F.lit("}"),
    )


def alert_line(id_: Column, vc: Column, prev_vc: Column, threshold: int = 10) -> Column:
    """The jump-alert text: sensor, current and previous level."""
    return F.concat(
        F.lit("Sensor="), _text_or_null(id_), F.lit(" current level="), _text_or_null(vc),
        F.lit(", previous level="), _text_or_null(prev_vc),
        F.lit(f", differs by more than {threshold}"),
    )


def plain_double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark renders doubles with the JVM's shortest-digit algorithm, but switches
    to exponent form below 1e-3 and from 1e7 up (``4.0E-4``). This rewrites
    such text into plain positional form with the same digits (``0.0004``);
    plain values keep their text, which always has a digit after the point.
    """
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = mant.startswith("-")
    m = F.regexp_replace(mant, "^-", "")
    ip = F.substring_index(m, ".", 1)
    fp_raw = F.substring_index(m, ".", -1)
    fp = F.when(fp_raw == "0", F.lit("")).otherwise(fp_raw)
    digits = F.concat(ip, fp)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big_whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - F.length(fp), F.lit(0))), F.lit(".0"))
    big_frac = F.concat(
        ip, fp.substr(F.lit(1), exp), F.lit("."), fp.substr(exp + 1, F.length(fp))
    )
    body = F.when(exp < 0, small).when(F.length(fp) <= exp, big_whole).otherwise(big_frac)
    rewritten = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(s.contains("E"), rewritten).otherwise(s)


def partial_line(cnt: Column, value: Column, ts_ms: Column | None = None) -> Column:
    """A partial as its record text: ``MyNum{count=1, value=0.5}``, or with a time
    ``MyData{count=1, timestamp=2, value=0.5}``."""
    if ts_ms is None:
        return F.concat(
            F.lit("MyNum{count="), _text_or_null(cnt), F.lit(", value="), plain_double_text(value), F.lit("}")
        )
    return F.concat(
        F.lit("MyData{count="), _text_or_null(cnt), F.lit(", timestamp="), _text_or_null(ts_ms),
        F.lit(", value="), plain_double_text(value), F.lit("}"),
    )


def state_line(key: Column, value: Column) -> Column:
    """A key and its state value (``null`` when the state is empty or expired)."""
    return F.concat(_text_or_null(key), F.lit(" "), _text_or_null(value))


def partial_pair_line(cnt: Column, value: Column) -> Column:
    """``(count,sum)`` as the keyed count-window job prints a partial."""
    return F.concat(F.lit("("), cnt.cast("string"), F.lit(","), plain_double_text(value), F.lit(")"))


RULE = "=" * 32  # the separator line of the top-N report


def top_n_block(entries: Column, end_text: Column) -> Column:
    """One report per window from an array of ``struct(rank, vc, cnt)``.

    The report starts with a line feed and a rule line; each rank adds
    ``Top<i>``, ``vc=``, ``count=`` and ``window end=`` lines and a rule.
    """
    ordered = F.array_sort(entries)
    parts = F.transform(
        ordered,
        lambda e: F.concat(
            F.lit("Top"), e["rank"].cast("string"), F.lit("\nvc="), e["vc"].cast("string"),
            F.lit("\ncount="), e["cnt"].cast("string"), F.lit("\nwindow end="), end_text,
            F.lit("\n" + RULE + "\n"),
        ),
    )
    return F.concat(F.lit("\n" + RULE + "\n"), F.array_join(parts, ""))
