"""ISO 8601 start dates to UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally T hh:mm[:ss[.fraction]], optionally Z or ±hh:mm.
# \z anchors at the very end, so a trailing newline does not match.
ISO_8601 = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
            r"(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
            r"(Z|([+-])([0-9]{2}):([0-9]{2}))?\z")


def parse_start_date(text: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` for ISO 8601 text, rounded to whole seconds.

    No offset means UTC; an offset is applied. Fractions of a second round to
    the nearest second, halves up. Any other shape, or an impossible date or
    time, gives null. Works in ``timestamp_ntz`` arithmetic throughout, so the
    session time zone never matters.
    """
    def at(i: int, n: int = 1) -> Column:
        return F.substring(text, i, n)

    def num(i: int, given: Column) -> Column:
        return F.when(given, at(i, 2).try_cast("int")).otherwise(0)

    # Text that matches has each part at a fixed place, the offset at the end.
    time = at(11) == "T"
    sec = num(18, time & (at(17) == ":"))
    round_up = F.when(time & (at(20) == ".") & (at(21) >= "5"), 1).otherwise(0)
    shifted_zone = at(-6).isin("+", "-") & (at(-3) == ":")
    sign = F.when(at(-6) == "-", -1).otherwise(1)
    offset = sign * (num(-5, shifted_zone) * 3600 + num(-2, shifted_zone) * 60)
    base = F.try_make_timestamp_ntz(at(1, 4).try_cast("int"), at(6, 2).try_cast("int"), at(9, 2).try_cast("int"),
                                    num(12, time), num(15, time), F.lit(0))
    shifted = F.timestamp_add("SECOND", sec + round_up - offset, base)
    return F.when(text.rlike(ISO_8601), F.when(sec <= 59, shifted))


def default_start_date() -> Column:
    """The value an absent start date takes: 0001-01-01 00:00:00."""
    return F.make_timestamp_ntz(F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
