"""Toxicity scores from a lexicon that tolerates misspellings and looks at a term's surroundings.

The lexicon holds general insults and the terms that labelled documents teach: whole words, and stems
that begin many words. Its terms form a trie. For each word of a text, a Levenshtein automaton walks
that trie and finds terms that the word spells exactly or with one mistake. The words around a hit tell
whether it quotes or reports abuse. A small logistic model weighs the counts of all this.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.session import stored


#: Insults that count as toxic before any label is seen.
INSULTS = ("bastard", "clown", "coward", "creep", "dimwit", "disgusting", "dumb", "fool", "freak", "garbage",
           "idiot", "imbecile", "jerk", "liar", "loser", "lunatic", "moron", "pathetic", "pig", "scum",
           "stupid", "trash", "vermin", "worthless")
#: Words and marks near a term that quote or report it.
REPORTS = frozenset("said says say called calling calls wrote writes quoted quote replied reported termed "
                    "insult slur word phrase".split())
QUOTES = frozenset("\"'`“”„‘’‚«»‹›")

#: Weights of :meth:`ToxicityModel.features` before any label is seen.
EXPECTED = [-3.0, 3.0, 0.3, 1.0, 1.0, 1.0]

_TRIM = ".,;:!?()[]{}<>*_-~|/\\" + "".join(QUOTES)
_LETTERS = re.compile(r"[^\W\d_]+")
_STEMS = range(3, 9)


class Trie:
    """The lexicon: exact terms match the beginning of a word, those marked True also whole words with one mistake.

    Terms marked None are harmless now and then, and count only in texts that have them often.
    """

    def __init__(self, terms: dict[str, bool | None]) -> None:
        self.root: dict = {}
        # One mistake leaves one half of a term as it is; terms that allow none are whole at the beginning.
        halves = {term: len(term) // 2 if fuzzy and len(term) >= 5 else len(term) for term, fuzzy in terms.items()}
        self.heads = {term[:half] for term, half in halves.items()}
        self.tails = {term[half:] for term, half in halves.items() if half < len(term)}
        self.sizes = [sorted({len(part) for part in parts}) for parts in (self.heads, self.tails)]
        for term, fuzzy in terms.items():
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = fuzzy and len(term) >= 5

    def match(self, word: str) -> int:
        """2 if ``word`` begins with a term (3: with a harmless one), 1 if it is a term but for one mistake, else 0.

        ``exact`` and ``off`` are the automaton's states: bit k is set when the letters of the trie's
        path so far spell the first k letters of the word with no mistake, or with one.
        """
        if not (any(word[:k] in self.heads for k in self.sizes[0]) or any(word[-k:] in self.tails for k in self.sizes[1])):
            return 0
        letters: dict[str, int] = {}
        for k, letter in enumerate(word):
            letters[letter] = letters.get(letter, 0) | 2 << k
        end = 1 << len(word)
        best = 0
        todo = [(self.root, 1, 3)]
        while todo:
            node, exact, off = todo.pop()
            for letter, child in node.items():
                if letter == "":
                    if exact:
                        return 3 if child is None else 2
                    if child and off & end:
                        best = 1
                    continue
                here = letters.get(letter, 0)
                now = exact << 1 & here
                one = off << 1 & here | exact | exact << 1 | now << 1
                if one:
                    todo.append((child, now, one))
        return best


def often(words: int) -> float:
    """How many hits set the tone of a text of so many words."""
    return max(2, words / 200)


@dataclass
class ToxicityModel:
    """A lexicon and the weights of what :meth:`features` counts."""

    terms: dict[str, bool | None]
    weights: list[float]
    window: int = 6
    remembered: int = 500_000
    _seen: dict[str, int] = field(default_factory=dict, repr=False)
    _trie: Trie | None = field(default=None, repr=False)

    def features(self, text: str | None) -> list[float]:
        """1, logarithms of the numbers of direct, quoted and misspelled hits, direct and misspelled ones for each word."""
        words = (text or "").lower().split()
        if self._trie is None:
            self._trie = Trie(self.terms)
        if len(self._seen) > self.remembered:
            self._seen.clear()
        seen = self._seen
        kinds = list(map(seen.get, words))
        if None in kinds:
            for word in {w for w, k in zip(words, kinds) if k is None}:
                seen[word] = self._trie.match(word.strip(_TRIM))
            kinds = list(map(seen.get, words))
        direct = quoted = misspelled = harmless = 0
        if any(kinds):
            harmless = kinds.count(3)
            for at, kind in enumerate(kinds):
                if kind and kind != 3:
                    near = words[max(0, at - self.window):at + self.window + 1]
                    opened = any(w[0] in QUOTES for w in near[:self.window + 1])
                    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in near[-self.window - 1:])
                    if opened and closed or any(w.strip(_TRIM) in REPORTS for w in near):
                        quoted += 1
                    elif kind == 2:
                        direct += 1
                    else:
                        misspelled += 1
        if harmless >= often(len(words)):
            direct += harmless
        return [1.0, math.log1p(direct), math.log1p(quoted), math.log1p(misspelled),
                10 * direct / (len(words) + 10), 10 * misspelled / (len(words) + 10)]

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher means more likely toxic."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(a * b for a, b in zip(self.weights, self.features(text)))))))


def _singled_out(toxic: int, clean: int) -> F.Column:
    """Whether chance would hardly give a term its ``a`` toxic documents next to its ``b`` clean ones."""
    share = (toxic + 1) / (toxic + clean + 2)
    # More documents bring more rare terms, of which some are toxic by chance; few of them come back in one text.
    least = 2 + math.log(toxic + clean + 2) / F.when(F.col("dense"), 2).otherwise(1)
    return (F.col("a") * -math.log(share) - F.col("b") * 4 > least) & (F.col("a") > 4 * F.col("b"))


def choose_terms(counts: list[tuple[str, int, int, int, bool]]) -> dict[str, bool | None]:
    """The lexicon from terms that labels single out.

    Each has its numbers of toxic documents, clean ones, and toxic ones with it as a word, and whether only
    texts with many of it were counted. Of terms that begin with one another, the one with the best counts
    stays. The values are those that :class:`Trie` takes.
    """
    good = [(a - 4 * b, a, len(t), t, w, dense) for t, a, b, w, dense in counts]
    out: dict[str, bool | None] = {}
    begins: set[str] = set()
    for _, a, _, term, whole, dense in sorted(good, reverse=True):
        if term not in begins and not any(term[:k] in out for k in range(1, len(term) + 1)):
            out[term] = None if dense else whole > 0.7 * a
            begins.update(term[:k] for k in range(1, len(term)))
    return out


def fit_weights(x: np.ndarray, y: np.ndarray, expected: list[float] | None = None, ridge: float = 0.3) -> list[float]:
    """Logistic regression by Newton's method with halved steps.

    A ridge holds all weights but the constant near those ``expected`` (else 0), so that what the labels
    hardly show keeps its weight.
    """
    hold = np.array([1e-3, *[ridge] * (x.shape[1] - 1)])
    start = np.array(expected or [0.0] * x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return (np.logaddexp(0, z) - y * z).sum() + (hold * (w - start) ** 2).sum() / 2

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (y - p) - hold * (w - start))
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term, and those where it comes back often enough to set the tone."""
    for batch in batches:
        counts: dict[tuple[str, bool], list[int]] = {}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = Counter(_LETTERS.findall((text or "").lower()))
            stems: Counter[str] = Counter()
            for word, n in words.items():
                for k in {*_STEMS, len(word)}:
                    if len(word) >= k:
                        stems[word[:k]] += n
            enough = often(sum(words.values()))
            for term, n in stems.items():
                for dense in (False, True)[:1 + (n >= enough)]:
                    row = counts.setdefault((term, dense), [0, 0, 0])
                    row[0 if label else 1] += 1
                    row[2] += bool(label) and term in words
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in counts]), pa.array([d for _, d in counts]),
             *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in range(3))],
            names=["term", "dense", "toxic", "clean", "whole"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> ToxicityModel:
    """Learn a model from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null: not labelled). Without labels, general insults
    alone decide.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxic-labels")
    numbers = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = numbers.get(1, 0), numbers.get(0, 0)
    general = dict.fromkeys(INSULTS, True)
    if not toxic or not clean:
        return ToxicityModel(general, EXPECTED)
    # Copies of a text say nothing new about its words.
    counts = (known.dropDuplicates(["text"]).mapInArrow(_count_terms, "term string, dense boolean, toxic long, clean long, whole long")
              .groupBy("term", "dense").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"), F.sum("whole").alias("w"))
              .where(_singled_out(toxic, clean)).groupBy("term").agg(F.max_by(F.struct("a", "b", "w", "dense"), F.struct(F.col("a") - 4 * F.col("b"), ~F.col("dense"))).alias("c"))
              .select("term", "c.*"))
    terms = general | choose_terms([tuple(r) for r in counts.collect()])        # the sample bounds them
    draft = ToxicityModel(terms, EXPECTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([draft.features(t) for t in batch.column(0).to_pylist()],
                                                       pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    rows = sorted(known.mapInArrow(count, "x array<double>, toxic int").collect())   # at most ``sample`` rows
    x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float)
    weights = fit_weights(x, y, EXPECTED)
    while min(weights[1:]) < 0:                          # a hit never makes a text look cleaner
        x[:, 1:] *= np.array(weights[1:]) > 0
        weights = [w if x[:, k].any() else 0.0 for k, w in enumerate(fit_weights(x, y, EXPECTED))]
    return ToxicityModel(terms, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's ``score``, from its whole ``text`` alone; a null or empty text has one too.

    An input column ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(text):
        return text.map(model.score)

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
