"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits read as the
Latin letters they imitate, everything else as a word break. An Aho-Corasick
automaton then finds all lexicon entries in one pass. Matches inside exception
phrases do not count. The summed weights, set against the length of the text,
give a score that a logistic curve turns into a probability.

The lexicon and the curve are learned from labelled documents: entries are words
or word beginnings that toxic documents use far more often than others.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import materialize

#: Cyrillic and Greek letters, digits and signs, and the Latin letters they are used for.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "к": "k", "м": "m",
    "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "υ": "u", "κ": "k", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Harmless phrases that contain words often used as insults.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "pathetic fallacy", "clown fish", "class clown", "pond scum", "soap scum",
    "sore loser", "stupid mistake", "idiot proof",
)
#: Entry lengths tried as word beginnings, and the least number of toxic documents for an entry.
STEM_LENGTHS = range(4, 10)
MIN_DOCS = 4
#: At least this share of an entry's documents must be toxic.
MIN_PRECISION = 0.6


class Folding(dict):
    """Translation table for ``str.translate``: letters stay, look-alikes are replaced, the rest is a space."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char, char if char.isalpha() else " ")
        return self[code]


class Lexicon(NamedTuple):
    """Entries with weights, and the logistic curve over (intercept, log weight sum, log length)."""

    entries: dict[str, float]
    curve: tuple[float, float, float]


def fold(text: str, table: Folding) -> str:
    """``text`` as folded words between single spaces, with a space at both ends."""
    # Signs used as letters count only inside words, so trailing runs of them stay word breaks.
    return f" {' '.join(text.lower().translate(table).split())} "


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word and word beginning occurs."""
    table, counts = Folding(), (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            words = set(fold(text.as_py() or "", table).split())
            terms = {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}
            counts[bool(toxic.as_py())].update(terms)
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
         pa.array([counts[0][t] for t in terms], pa.int64())],
        names=["term", "toxic", "other"],
    )


def choose_entries(terms: pd.DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Lexicon entries with log-odds weights; a word beginning must gather more than one word explains."""
    weights: dict[str, float] = {}
    rate = (terms["toxic"] + 0.5) / (n_toxic + 1) / ((terms["other"] + 0.5) / (n_other + 1))
    docs = dict(zip(terms["term"], terms["toxic"]))
    best_word: Counter = Counter()
    for term, n in docs.items():
        if term.endswith(" "):
            for size in STEM_LENGTHS:
                stem = term.rstrip()[: size + 1]
                best_word[stem] = max(best_word[stem], n)
    order = sorted(zip(terms["term"], rate), key=lambda t: (len(t[0]), t[0]))
    for term, r in order:
        covered = any(term[: size + 1] in weights for size in STEM_LENGTHS if size + 1 < len(term))
        stem_of_one = not term.endswith(" ") and docs[term] < 2 * best_word[term]
        if not covered and not stem_of_one:
            weights[term] = math.log(r)
    return weights


def automaton(entries: dict[str, float]) -> ahocorasick.Automaton:
    """Automaton over entries (with weights) and exception phrases (with none)."""
    machine = ahocorasick.Automaton()
    for entry, weight in entries.items():
        machine.add_word(entry, (len(entry), weight))
    for phrase in EXCEPTIONS:
        machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
    machine.make_automaton()
    return machine


def matched_weight(folded: str, machine: ahocorasick.Automaton) -> float:
    """Summed weight of all entries in a folded text outside exception phrases."""
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in machine.iter(folded)]
    excused = sorted((a, b) for a, b, weight in found if weight is None)
    starts, reach = [a for a, _ in excused], [0, *accumulate((b for _, b in excused), max)]
    return sum(w for a, b, w in found if w is not None and reach[bisect_right(starts, a)] < b)


def features(text: str | None, machine: ahocorasick.Automaton, table: Folding) -> tuple[float, float]:
    """Log of the matched weight and of the length in words."""
    folded = fold(text or "", table)
    return math.log1p(matched_weight(folded, machine)), math.log1p(folded.count(" ") - 1)


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Ridge-penalised logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return tuple(float(b) for b in beta)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_docs: int = 30_000, seed: int = 11) -> Lexicon:
    """Learn from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0/1).

    At most about ``max_docs`` labels are used, drawn by hash before any text is
    read. Two thirds choose the entries; the others fit the curve, so it sees entries
    at their worth on new text. Null labels are left out. Without any toxic document
    the lexicon is empty.
    """
    known = labels.where("toxic IS NOT NULL")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(3_000_000))
    share = min(1.0, max_docs / max(known.count(), 1))
    chosen = known.select("doc_id", "toxic", draw.alias("_draw")).where(F.col("_draw") < int(3_000_000 * share)).distinct()
    # About ``max_docs`` labels at most, as repeated ones are left out, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    drawn = materialize(sample, "toxicity-sample")
    first, second = drawn.where("_draw % 3 > 0"), drawn.where("_draw % 3 = 0")
    sizes = {bool(r["toxic"]): r["count"] for r in first.groupBy("toxic").count().collect()}
    terms = (
        first.select("text", "toxic").mapInArrow(_count_terms, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= MIN_DOCS) & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("other"))))
        .toPandas()
    )
    entries = choose_entries(terms, sizes.get(True, 0), sizes.get(False, 0))
    machine = automaton(entries)

    @F.pandas_udf("weight double, length double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        table = Folding()
        return pd.DataFrame([features(t, machine, table) for t in texts], columns=["weight", "length"], dtype=float)

    rest = second.select(measure("text").alias("x"), "toxic").select("x.*", "toxic").toPandas()
    if rest.empty:
        return Lexicon(entries, (-2.0, 1.0, 0.0))
    return Lexicon(entries, fit_curve(rest[["weight", "length"]].to_numpy(), rest["toxic"].to_numpy(float)))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a text is toxic; null and empty texts match nothing and score like clean ones."""
    machine, (base, by_weight, by_length) = automaton(lexicon.entries), lexicon.curve

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = Folding()
        x = np.array([features(t, machine, table) for t in texts], float).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-np.clip(base + x @ np.array([by_weight, by_length]), -500, 500))))

    return score(F.coalesce(text, F.lit("")))
