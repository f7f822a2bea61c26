"""Exact decimal ratios and the lenient reading of the overall-odds text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading numeric prefix of a free-text odds value: optional white space, an
# optional sign, digits with an optional point and digits (or a point and
# digits), then an optional exponent.
ODDS_PREFIX_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _dec(c: Column) -> Column:
    # Twenty digits hold any 64-bit integer; a decimal(20,0) over decimal(20,0)
    # division keeps 18 fractional digits, far more than the places reported.
    return c.cast(T.DecimalType(20, 0))


def ratio(numerator: Column, denominator: Column, places: int, precision: int = 24) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    The quotient is taken in decimals, never in doubles, so 23 / 160 * 100
    gives 14.38 and not 14.37. A zero or null denominator gives null.
    """
    q = F.try_divide(_dec(numerator), _dec(denominator))
    return F.round(q, places).cast(T.DecimalType(precision, places))


def percent_remaining(prizes_remaining: Column, total_prizes: Column) -> Column:
    """Share of a tier's prizes still unclaimed, in percent to two places."""
    return ratio(prizes_remaining.cast("long") * F.lit(100), total_prizes, 2)


def odds_as_decimal(odds: Column) -> Column:
    """Read odds text leniently as decimal(10,2): its numeric prefix, else 0.00.

    Null stays null; text with no numeric prefix (empty text included) is 0.00;
    a prefix too large for decimal(10,2) gives null.
    """
    prefix = F.regexp_extract(odds, ODDS_PREFIX_PATTERN, 1)
    value = F.round(prefix.try_cast(T.DecimalType(38, 28)), 2).try_cast(T.DecimalType(10, 2))
    return (F.when(odds.isNull(), F.lit(None).cast(T.DecimalType(10, 2)))
            .when(prefix == "", F.lit(0).cast(T.DecimalType(10, 2)))
            .otherwise(value))
