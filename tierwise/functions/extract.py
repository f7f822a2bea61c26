"""Extract a print run ("approximately 1,234,000 tickets") from free text.

Patterns are tried in order; only the leftmost match of each counts. The
captured run of digits and commas loses its commas and must be a 32-bit
number in the accepted range, otherwise the next pattern is tried. All of it
is one ``coalesce`` of JVM regex expressions, so it short-circuits and never
throws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?iU): ignore case, and let \s match any Unicode white space (U+00A0 included).
# Group 1 is the number: a run of ASCII digits and commas.
APPROXIMATELY_N_TICKETS = r"(?iU)approximately\s+([0-9,]+)\s+tickets"
SALE_OF_APPROXIMATELY_N_TICKETS = r"(?iU)sale\s+of\s+approximately\s+([0-9,]+)\s+tickets"
BASED_ON_SALE_OF_APPROXIMATELY_N = r"(?iU)based\s+on\s+(?:the\s+)?sale\s+of\s+approximately\s+([0-9,]+)"
N_TICKETS = r"(?iU)([0-9,]+)\s+tickets"
N_ALONE = r"(?iU)^\s*([0-9,]+)\s*$"

# The two-pattern rule used by the loader.
STRICT_PATTERNS = (APPROXIMATELY_N_TICKETS, N_ALONE)
# The five-pattern rule, most specific first.
LOOSE_PATTERNS = (APPROXIMATELY_N_TICKETS, SALE_OF_APPROXIMATELY_N_TICKETS,
                  BASED_ON_SALE_OF_APPROXIMATELY_N, N_TICKETS, N_ALONE)

# Accepted print-run range, inclusive.
MIN_PRINTED = 1_000
MAX_PRINTED = 1_000_000_000


def _attempt(text: Column, pattern: str, low: int, high: int) -> Column:
    # Most texts give no digits; a failed cast would cost more than the pattern, so it never sees an empty text.
    n = F.nullif(F.translate(F.regexp_extract(text, pattern, 1), ",", ""), F.lit("")).try_cast("int")
    # As a list of one, so that the pattern runs once for the test and the result.
    return F.get(F.filter(F.array(n), lambda found: found.between(low, high)), 0)


def printed_tickets(text: Column, patterns: Sequence[str] = STRICT_PATTERNS,
                    low: int = MIN_PRINTED, high: int = MAX_PRINTED) -> Column:
    """The first in-range number the patterns capture from ``text``, else null."""
    return F.coalesce(*[_attempt(text, p, low, high) for p in patterns])


def printed_tickets_loose(text: Column) -> Column:
    """:func:`printed_tickets` with the five-pattern rule."""
    return printed_tickets(text, LOOSE_PATTERNS)
