"""Toxicity by a weighted lexicon, matched through disguises and normalised by length.

Texts are folded first: lower case, look-alike letters of other scripts and digits that
stand for letters become the plain letter. An Aho-Corasick automaton then finds every entry
of the lexicon in one pass: whole words, and stems (``stem*``) that begin a word, since many
languages insult in compounds. Hits inside an exception phrase do not count. The score is a
logistic function of the summed weights per hundred words.

The lexicon's weights and the logistic curve are learned from labelled documents, at most
``TRAINING_DOCUMENTS`` of each label. Half of them give the lexicon, half the curve.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts, saved

TRAINING_DOCUMENTS = 3_000
LEXICON_ENTRIES = 300
STEM_LENGTHS = (4, 5, 6)
#: A lexicon entry is at least this many times likelier in a toxic document,
LEAST_ODDS = 10.0
#: and is in at least this share of them, lest the rare words of a copied text count.
LEAST_SHARE = 0.02

#: Letters of other scripts, and signs and digits, written in place of plain letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i",
    "ѕ": "s", "ј": "j", "ԁ": "d", "һ": "h", "ӏ": "l", "к": "k", "м": "m", "т": "t",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Harmless phrases that contain words people also use as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "idiot proof", "sore loser")

_FOLD = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case with look-alikes replaced; one character for one."""
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    slope: float
    intercept: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        """Finds lexicon entries; each match tells its length, word weight and stem weight."""
        machine = ahocorasick.Automaton()
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), None, None))
        for entry in {e.rstrip("*") for e in self.weights}:
            stem_weight = self.weights.get(entry + "*", 0.0)
            word_weight = max(stem_weight, self.weights.get(entry, 0.0))
            machine.add_word(entry, (len(entry), word_weight, stem_weight))
        if len(machine):
            machine.make_automaton()
        return machine


def density(text: str, machine: ahocorasick.Automaton) -> float:
    """Lexicon weight per hundred words, on a log scale; 0 without words or hits."""
    if not len(machine):
        return 0.0
    folded = fold(text)
    hits: dict[int, float] = {}
    excused = []
    for last, (length, word_weight, stem_weight) in machine.iter(folded):
        start, end = last + 1 - length, last + 1
        if folded[start - 1 : start].isalnum():
            continue
        if word_weight is None:
            excused.append((start, end))
        else:
            weight = stem_weight if folded[end : end + 1].isalnum() else word_weight
            hits[start] = max(hits.get(start, 0.0), weight)
    if not hits:
        return 0.0
    total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in excused))
    return math.log1p(100 * total / max(1, len(text.split())))


def _labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most ``TRAINING_DOCUMENTS`` labelled documents of each label."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    by_hash = F.xxhash64("doc_id")
    chosen = [
        known.where(F.col("toxic") == value).orderBy(by_hash, "doc_id").limit(TRAINING_DOCUMENTS)
        for value in (0, 1)
    ]
    picked = chosen[0].unionAll(chosen[1]).withColumn("for_lexicon", F.pmod(by_hash, 2) == 0)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def _entries(texts: Iterable[str]) -> Iterator[tuple]:
    """The distinct words and stems of each text."""
    for text in texts:
        words = {w for w in _WORD.findall(fold(text)) if 3 <= len(w) <= 40}
        stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}
        yield ([*words, *stems],)


def specific(documents: dict[str, int]) -> list[str]:
    """Drop stems that say no more than one longer entry: ``idio*`` beside ``idiot``."""

    def needed(entry: str) -> bool:
        stem = entry.rstrip("*")
        return not any(
            e != entry and e.startswith(stem) and len(e.rstrip("*")) + (e[-1] != "*") > len(stem)
            and n >= 0.8 * documents[entry]
            for e, n in documents.items()
        )

    return [e for e in documents if e[-1] != "*" or needed(e)]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from the documents that ``labels`` (doc_id, toxic 0 or 1) names.

    Without documents of both labels the lexicon is empty and every score is 0.
    """
    sample = saved(_labelled_sample(docs, labels), "toxicity-sample")
    lexicon_half = sample.where("for_lexicon")
    sizes = {r["toxic"]: r["count"] for r in lexicon_half.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    weights: dict[str, float] = {}
    if n_toxic and n_clean:
        odds = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
        strong = (
            map_texts(lexicon_half, ["toxic"], "entries array<string>", _entries)
            .select("toxic", F.explode("entries").alias("entry"))
            .groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
            .withColumn("odds", odds)
            .where((F.col("toxic") >= max(3, LEAST_SHARE * n_toxic)) & (F.col("odds") >= LEAST_ODDS))
            .orderBy(F.desc(F.col("toxic") * F.log("odds")), "entry")
            .limit(LEXICON_ENTRIES)
        )
        found = {r["entry"]: r for r in strong.collect()}
        kept = specific({entry: r["toxic"] for entry, r in found.items()})
        weights = {entry: math.log(found[entry]["odds"]) for entry in kept}
    model = ToxicityModel(weights, 0.0, -50.0)
    if not weights:
        return model

    def measure(texts: Iterable[str]) -> Iterator[tuple]:
        machine = model.automaton()
        for text in texts:
            yield (density(text, machine),)

    rows = map_texts(sample.where("not for_lexicon"), ["toxic"], "x double", measure).collect()
    slope, intercept = logistic_fit(
        np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)
    )
    return ToxicityModel(weights, slope, intercept)


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps; classes weigh alike."""
    if not len(x) or y.min() == y.max():
        return 1.0, -1.0
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + ridge * beta
        bend = (design.T * (weight * p * (1 - p))) @ design + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts have no hits."""

    def work(texts: Iterable[str]) -> Iterator[tuple]:
        machine = model.automaton()
        for text in texts:
            x = model.slope * density(text, machine) + model.intercept
            yield (1 / (1 + math.exp(-max(-50.0, min(50.0, x)))),)

    return map_texts(docs, ["doc_id"], "score double", work)
