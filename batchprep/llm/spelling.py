"""Group spelling variants of words: every word points to a much more frequent one next to it.

Two words are near if one letter was put in, left out or replaced. To find such
pairs without comparing all words, one word gives two disjoint chunks, its front and
its back half, and the other gives its letter runs at every place where such a chunk
can stand, shifted by one letter at most. One edit leaves one of the two chunks
whole. As many words share an ending, a chunk's key also holds one half of the
remaining letters: by the same argument one of these is whole too. What agrees is
then verified by edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import materialize

#: Distinct words that a task gathers before it passes their counts on.
FLUSH_WORDS = 1 << 18


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters that occurs often enough, A-Z in lower case.

    Letters are A-Z and those from U+00C0 to U+00FF. Null and empty texts hold no words.
    """
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes know only A-Z as capitals.
                counts.update(run.findall(text.as_buffer().to_pybytes().lower().decode() if text.is_valid else ""))
                if len(counts) >= FLUSH_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(shorter_by: int) -> str:
    """SQL for the four keys by which a word meets words that have ``shorter_by`` letters less.

    Each names the length of the shorter word and all letters but one quarter.
    """
    size = f"(length(word) - {shorter_by})"
    half = f"({size} div 2)"
    cuts = ["0", f"({half} div 2)", half, f"(({size} + {half}) div 2)", size]
    keys = [
        f"xxhash64({size}, {i}, left(word, {a}), substring(word, {b} + {shorter_by + 1}))"
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return f"explode(array({', '.join(keys)}))"


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words one edit apart: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and ``n``. No word can have more partners than there are ways to edit it.
    """
    chunks = words.selectExpr(f"{_keys(0)} AS key", "word", "n")
    longer = words.where(F.length("word") > 1).selectExpr(f"{_keys(1)} AS key", "word AS other", "n AS other_n")
    equal = chunks.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    both = equal.withColumn("same", F.lit(True)).unionByName(longer.withColumn("same", F.lit(False)))
    pairs = (
        chunks.join(both, "key")
        .where((~F.col("same") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n").distinct()
    )
    return pairs.select(F.inline(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )))


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root`` for links (``word``, ``form``) that lead on at most ``steps`` times."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-links")
    reach = 1
    while reach < steps:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-links"
        )
        reach *= 2
    return links


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its form and the root to which forms lead.

    ``words`` has distinct ``word`` and ``n``. A word's ``form`` is its most frequent
    near word, ties to the first by code point, if that is at least ``ratio`` times as
    frequent; else null. ``root`` is the last form reached, or the word itself.
    ``n_near`` counts near words, ``form_n`` is the form's ``n``. An empty table gives
    an empty one. As each form is ``ratio`` times as frequent as the last, chains are short.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = materialize(words.select("word", "n"), "spelling-words")
    least, most = words.agg(F.min("n"), F.max("n")).first()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= ratio * F.col("n")
    grouped = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    steps = int(math.log(most / least, ratio) + 1e-9) if most else 0
    roots = _follow(grouped.where("form IS NOT NULL"), steps)
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
