"""Bind the model keys of JSON documents, a batch of bodies at a time.

A document is parsed once, and only the values that a model asks for leave it, each checked for its JSON type.
Objects are parsed into tuples of (key, value) pairs, so that a key given twice can be seen and refused.
Bound values are gathered by field, as they are packed, and not in an object for each document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What a member that breaks its type rule becomes.
BAD = object()
_SLICE = 1000


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=_refuse)


def parsed(body: str | None) -> object:
    """The value of a JSON text; ``BAD`` for anything else."""
    try:
        return BAD if body is None else _decoder.decode(body)
    except (ValueError, RecursionError):
        return BAD


def reader(defaults: dict[str, object]) -> Callable[[tuple], tuple[tuple, tuple[bool, ...], bool]]:
    """A function that reads an object's values of these keys, which are in lower case, in any letter case.

    It returns the values, with defaults for absent keys, which keys are present, and whether none is given twice.
    Objects that list their keys alike share the search for them.
    """
    spare = tuple(defaults.values())

    @lru_cache(maxsize=256)
    def places(keys: tuple[str, ...]) -> tuple[Callable[[tuple], tuple], tuple[bool, ...], bool]:
        lower = [key.lower() for key in keys]
        last = {key: i for i, key in enumerate(lower)}
        present = tuple(key in last for key in defaults)
        return (itemgetter(*(last.get(key, len(keys) + i) for i, key in enumerate(defaults))), present,
                sum(key in defaults for key in lower) == sum(present))

    def read(obj: tuple) -> tuple[tuple, tuple[bool, ...], bool]:
        keys, values = zip(*obj) if obj else ((), ())
        pick, present, once = places(keys)
        return pick(values + spare), present, once

    return read


def all_int32(values: Sequence) -> bool:
    """Whether each of these values is a JSON integer within 32 bits."""
    return set(map(type, values)) <= {int} and (not values or (min(values) >= -2 ** 31 and max(values) < 2 ** 31))


def all_texts(values: Sequence) -> bool:
    """Whether each of these values is a JSON string or null."""
    return set(map(type, values)) <= {str, type(None)}


def texts(values: list[str | None]) -> pa.Array:
    """Strings as an Arrow array."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # An escape may stand for half of a surrogate pair, which UTF-8 can't hold.
        return pa.array([v and v.encode("utf-8", "replace").decode() for v in values], pa.string())


def lists(lengths: list[int | None], items: pa.Array) -> pa.Array:
    """Consecutive ``items`` as lists of these lengths, where None stands for a null."""
    offsets = pa.array(accumulate((n or 0 for n in lengths), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, items, mask=pa.array([n is None for n in lengths], pa.bool_()))


def bound(body: Column, bind: Callable[[Iterable[object]], pa.Array], spark_type: str) -> Column:
    """What ``bind`` makes of the bodies' parsed values, as a column.

    Filters on the result stay above the projection that computes it, so no body is parsed twice.
    """
    def run(bodies: pa.Array) -> pa.Array:
        # In slices, as the bound values take far more memory before they are packed.
        starts = range(0, max(len(bodies), 1), _SLICE)
        return pa.concat_arrays([bind(map(parsed, bodies[k:k + _SLICE].to_pylist())) for k in starts])

    run.__annotations__ = {"bodies": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, spark_type).asNondeterministic()(F.make_valid_utf8(body))
