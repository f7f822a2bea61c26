"""Two-stage suffix sorting: sort the suffixes smaller than their successors, induce the rest."""

from __future__ import annotations

import numpy as np


def _next_smaller_than_successor(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is smaller than the one after it, and the next place at or after it that is."""
    step = text[1:].astype(np.int16) - text[:-1]
    place = np.arange(len(step))
    changes = np.minimum.accumulate(np.where(step != 0, place, len(step) - 1)[::-1])[::-1]
    smaller = np.append(step[changes] > 0, True)
    following = np.minimum.accumulate(np.where(smaller, np.arange(len(text)), len(text) - 1)[::-1])[::-1]
    return smaller, following


def _sorted_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the ``depth`` bytes that begin there."""
    places = places[np.argsort(words[places], kind="stable")]
    tied = np.zeros(len(places), bool)                   # equal to the place before, so far
    tied[1:] = words[places[1:]] == words[places[:-1]]
    for at in range(8, depth, 8):
        group = tied.copy()
        group[:-1] |= tied[1:]
        open_ = np.flatnonzero(group)
        if not len(open_):
            break
        some = places[open_]
        word = words[np.minimum(some + at, len(words) - 1)]
        run = np.cumsum(~tied[open_])
        order = np.lexsort((word, run))
        places[open_] = some[order]
        word, run = word[order], run[order]
        tied[open_[1:]] = (word[1:] == word[:-1]) & (run[1:] == run[:-1])
    return places


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places of ``text`` in the order of the suffixes that begin there.

    ``text`` are bytes of which the last is greater than the one before; ``wanted`` marks places at least
    ``depth`` bytes before the end. Suffixes that agree in their first ``depth`` bytes may come in any order.
    """
    smaller, following = _next_smaller_than_successor(text)
    # A suffix that isn't smaller than its successor needs it sorted first, up to the next one that is.
    need = np.zeros(len(text) + 1, np.int32)
    ends = np.flatnonzero(wanted[:-1] & ~wanted[1:])
    np.add.at(need, ends, 1)
    np.add.at(need, np.maximum(following[ends], ends) + 1, -1)
    active = wanted | (np.cumsum(need[:-1]) > 0)

    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    words = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    direct = _sorted_directly(words, np.flatnonzero(active & smaller), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def before(places: np.ndarray) -> np.ndarray:
        """Places just before that wait for these."""
        places = places[places > 0] - 1
        return places[active[places] & ~smaller[places]]

    for letter in range(256):
        wave = np.concatenate(induced[letter]) if induced[letter] else direct[:0]
        bucket = []
        onward = []
        while len(wave):                                 # runs of one letter grow within their bucket
            bucket.append(wave)
            waiting = before(wave)
            same = text[waiting] == letter
            onward.append(waiting[~same])
            wave = waiting[same]
        own = direct[cuts[letter]:cuts[letter + 1]]
        out += [*bucket, own]
        waiting = np.concatenate([*onward, before(own)])
        if len(waiting):
            letters = text[waiting]
            waiting = waiting[np.argsort(letters, kind="stable")]
            found, starts = np.unique(text[waiting], return_index=True)
            for target, part in zip(found.tolist(), np.split(waiting, starts[1:])):
                induced[target].append(part)
    order = np.concatenate(out)
    return order[wanted[order]]


def same_as_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix has a common prefix of at least ``depth`` bytes with the one before it in ``order``."""
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    for at in [*range(0, depth - 7, 8), depth - 8]:
        left = left[words[order[left] + at] == words[order[left - 1] + at]]
    same[left] = True
    return same
