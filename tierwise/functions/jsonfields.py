"""Bind JSON object keys in any letter case and check their JSON types.

Documents are parsed once into a ``VARIANT``; an object is then viewed as a
``map<string, variant>`` whose keys keep their original spelling, so a key
given twice in different cases shows up as two entries and can be refused.
A variant can't hold one spelling twice; in the few bodies that have such keys,
:func:`with_parsed` first tells them apart by their letter case.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "end of body"


def parse(body: Column) -> Column:
    """The body as a variant, null when it is not one well-formed JSON value with distinct keys."""
    # The parser ignores what follows the first value, so the body is read as the first of two list items.
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_END}"]')))
    only = F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(only, 0)


def _tell_apart(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """An object in which the last of equal keys keeps its spelling and an earlier one swaps its letter case."""
    left = Counter(key for key, _ in pairs)
    names = set(left)
    out: dict[str, object] = {}
    for key, value in pairs:
        left[key] -= 1
        if not left[key]:
            out[key] = value
        elif key.swapcase() not in names:
            out.setdefault(key.swapcase(), value)
    return out


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _with_distinct_keys(body: str) -> str | None:
    try:
        return json.dumps(json.loads(body, object_pairs_hook=_tell_apart, parse_constant=_refuse))
    except (ValueError, RecursionError):
        return None


def with_parsed(df: DataFrame, name: str, text: str = "_text") -> DataFrame:
    """Add the variant of ``body`` as ``name``, and as ``text`` the JSON it was read from.

    Only bodies that don't parse at once go through Python, which finds the few that merely repeat a key.
    """
    @F.pandas_udf("string")
    def distinct_keys(body: pd.Series) -> pd.Series:
        return body.map(_with_distinct_keys, na_action="ignore")

    df = df.withColumn("_once", parse(F.col("body")))
    df = df.withColumn("_again", distinct_keys(F.when(F.col("_once").isNull(), F.col("body"))))
    return df.withColumns({name: F.coalesce("_once", parse(F.col("_again"))),
                           text: F.coalesce("_again", "body")}).drop("_once", "_again")


def as_object(v: Column) -> Column:
    """The variant as ``map<string, variant>``, null unless it is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>``, null unless it is a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "VOID", "null")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("number"))


def is_json_null(v: Column) -> Column:
    return F.schema_of_variant(v) == "VOID"


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def members(obj: Column) -> Column:
    """``struct(keys, values)`` of an object: its keys in lower case and their values, in one order; null for a null.

    Opening an object copies its values, so this belongs in a column or lambda of its own that :func:`member` reads.
    """
    return F.when(obj.isNotNull(), F.struct(F.transform(F.map_keys(obj), F.lower).alias("keys"),
                                            F.map_values(obj).alias("values")))


def member(of: Column, key: str) -> Column:
    """The first value of ``key`` in any letter case among :func:`members`, null when it is absent."""
    return F.get(of["values"], (F.array_position(of["keys"], key.lower()) - 1).cast("int"))


def repeats(of: Column, keys: list[str]) -> Column:
    """Whether one of ``keys`` is given more than once, in any letter case, among :func:`members`."""
    known = F.filter(of["keys"], lambda k: k.isin([key.lower() for key in keys]))
    return (F.size(F.array_distinct(of["keys"])) < F.size(of["keys"])) & (F.size(F.array_distinct(known)) < F.size(known))


def int32(value: Column, default: Column) -> Column:
    """A member that must be a JSON integer within 32 bits: ``default`` when absent, null when it is anything else."""
    return F.when(value.isNull(), default).when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def kept_apart(value: Column) -> Column:
    """``value`` as it is, but filters on it stay above the projection that computes it.

    The optimizer takes ``spark_partition_id``, which is never negative, for non-deterministic. It would otherwise
    rewrite a filter into the decoding expressions, which would then run again for every place that names them.
    """
    return F.when(F.spark_partition_id() >= 0, value)
