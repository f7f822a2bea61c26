"""Text keys and length rules for identifiers and names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_key(c: Column) -> Column:
    """Comparison key that ignores letter case, accents and trailing spaces.

    Unicode case folding, canonical decomposition with the combining marks
    dropped, then trailing U+0020 spaces removed; leading spaces count. Two
    strings are equal under the stored tables' collation when their keys are.
    ASCII text takes Spark's own functions. The rest goes through an
    Arrow-batched pandas UDF, since Spark SQL has no Unicode normalisation
    function and its collations also equate letters such as "æ" and "ae".
    The UDF is defined locally so it is shipped to the Python workers by
    value and needs no installed package there.
    """
    def fold_series(s: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.casefold())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).rstrip(" ")

        return s.map(fold, na_action="ignore")

    ascii_only = F.octet_length(c) == F.char_length(c)
    folded = F.pandas_udf(fold_series, T.StringType())(F.when(~ascii_only, c))
    return F.when(ascii_only, F.rtrim(F.lower(c))).otherwise(folded)


def stored_length(c: Column) -> Column:
    """Length in code points once trailing U+0020 spaces are removed."""
    return F.char_length(F.rtrim(c))


def cut_to_limit(c: Column, limit: int) -> Column:
    """The value as stored: over-long only through trailing spaces means cut to the limit."""
    return F.when(F.char_length(c) > limit, F.substring(c, 1, limit)).otherwise(c)
