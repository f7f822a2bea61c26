"""Token ids of whole texts, with the ids of repeated words remembered.

A byte-level BPE with the usual split pattern never merges across a single space or line feed that
has other characters on both sides. Texts are therefore cut there, and each distinct piece is
encoded once per worker; the ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import re
import string
import struct

import numpy as np

#: A place where a text may be cut without changing its ids.
_CUT = re.compile(r"\S(?=[ \n]\S)")
#: Marks after a word that the split pattern always keeps apart from it; an apostrophe may begin a suffix.
_MARKS = string.punctuation.replace("'", "")
#: Byte-level vocabularies spell printable bytes as themselves and all others, in order, from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_SPACE = chr(_SPELLED[32])


class _Irregular(Exception):
    """A word that doesn't stand alone: white space is next to the place where the text was cut."""


class _Words(dict):
    """Ids of words that follow a single space, or a line feed that they begin with; found when first asked for."""

    def __init__(self, tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self.alone: dict[str, bytes] = {}

    def _letters(self, word: str, before: str = "") -> bytes:
        """The ids of letters alone: the split pattern keeps them together, so the model needs no splitting."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
        found = [token.id for token in self._tokenize(before + spelled)]
        return struct.pack(f"<{len(found)}I", *found)

    def piece(self, text: str) -> bytes:
        """The ids of a piece of text that stands alone."""
        ids = self.alone.get(text)
        if ids is None:
            if text.isalpha():
                ids = self._letters(text)
            else:
                found = self._tokenizer.encode(text, add_special_tokens=False).ids
                ids = struct.pack(f"<{len(found)}I", *found)
            self.alone[text] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem.isalpha():
            ids = self[stem] + self.piece(word[len(stem):]) if len(stem) < len(word) else self._letters(word, _SPACE)
        else:
            body = word.removeprefix("\n")
            if not body or body[0].isspace() or body[-1].isspace():
                raise _Irregular
            ids = self.piece(" " + body) if len(body) == len(word) else self.piece("\n") + self.piece(body)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE file, as its library does for the whole text."""

    def __init__(self, tokenizer_file: str, remembered: int = 900_000) -> None:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._whole = tokenizer
        #: Their strings are found before a text is cut into words, so such texts are never cut here.
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._words = _Words(tokenizer)
        self._remembered = remembered

    def ids(self, text: str | None) -> np.ndarray:
        """Little-endian unsigned 32-bit ids of ``text``; none for a null."""
        if not text:
            return np.zeros(0, "<u4")
        if any(token in text for token in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4")
        words = self._words
        if len(words) + len(words.alone) > self._remembered:
            words.clear()
            words.alone.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        if first and not first[0].isspace() and not first[-1].isspace():
            try:
                return np.frombuffer(words.piece(first) + b"".join(map(words.__getitem__, rest)), "<u4")
            except _Irregular:
                pass
        cuts = [0, *(m.end() for m in _CUT.finditer(text)), len(text)]
        return np.frombuffer(b"".join(words.piece(text[a:b]) for a, b in zip(cuts, cuts[1:])), "<u4")


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
