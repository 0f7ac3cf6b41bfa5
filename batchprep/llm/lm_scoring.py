"""Score texts with a language model learned from the corpus itself.

Two models are counted over all training documents: a byte model that predicts by
partial matching (:mod:`batchprep.llm.ppm`) and, as a baseline, word frequencies.

Both keep every count. The most frequent n-grams and words are looked up while
texts are read; the others are joined with the stored counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchprep.llm import ppm
from batchprep.llm.common import join_lookup, materialize, small_batches

#: N-grams that make up at least one in so many of all are looked up on the spot, the others joined. So many can
#: qualify at most, and the share of text left to the join is about the same at every size of the corpus.
NGRAM_SHARE = 1 << 22
#: At most so many words, the most frequent ones, are looked up on the spot; others are joined.
MAX_FREQUENT_WORDS = 1 << 16
#: N-grams of the stored counts that a task turns into a model at a time.
GROUP_NGRAMS = 1 << 19
#: Distinct words, and bytes of text, that a task gathers before it passes their counts on.
FLUSH_WORDS, FLUSH_BYTES = 1 << 18, 1 << 21
SMOOTHING = 0.1
END = b""


def words_of(text: str | None) -> list[bytes]:
    """Whitespace-separated words with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            counts[END] += 1
            if len(counts) >= FLUSH_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        codes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        codes, counts = np.unique(codes, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "n"])

    parts: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for text in batch.column(0):
            data = np.frombuffer(ppm.encode(words_of(text.as_py())), np.uint8)
            parts.append(ppm.ngram_codes(data))
            size += len(data)
            if size >= FLUSH_BYTES:
                yield flush()
                parts, size = [], 0
    yield flush()


def least_count(counts: DataFrame, limit: int) -> int:
    """Smallest power of two that at most ``limit`` rows of ``counts`` reach in column ``n``."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = dict(counts.groupBy(level.alias("level")).count().collect())
    power = max(sizes, default=0) + 1
    while power > 0 and sum(n for p, n in sizes.items() if p >= power - 1) <= limit:
        power -= 1
    return 1 << power


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often every n-gram (``code``, ``n``) stands in the single text column of ``texts``."""
    counted = texts.mapInArrow(_count_ngrams, "code long, n long")
    return materialize(counted.groupBy("code").agg(F.sum("n").alias("n")), "lm-ngrams")


def frequent_ngrams(counts: DataFrame) -> ppm.Frequent:
    """Scores of the n-grams of ``counts`` that hold at least one in ``NGRAM_SHARE`` of all."""
    least = (counts.agg(F.sum("n")).first()[0] or 0) / NGRAM_SHARE
    total = F.sum("n").over(Window.partitionBy(F.shiftright("code", 8)))
    kept = counts.withColumn("total", total).where(F.col("n") >= least).toArrow()
    codes, n, total = (kept[name].to_numpy() for name in ("code", "n", "total"))
    return ppm.Frequent(codes.astype(np.uint64), np.log10((n - ppm.ESCAPE) / total))


def score_ngrams(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``wanted`` (distinct ``code``, ``times``) with the ``score`` of each n-gram under the model of all ``counts``."""
    short = F.col("code").bitwiseAND(F.lit(ppm.suffix_mask(ppm.SHARED - 1)))
    ends = counts.groupBy(short.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    codes, n = ends["code"].to_numpy().astype(np.uint64), ends["n"].to_numpy()
    shared = ppm.Model([ppm.shorten(codes, n, order) for order in range(ppm.SHARED)]).levels

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score a partition sorted by context end; one group may continue in the next batch."""

        def search(rows: pa.Table) -> pa.RecordBatch:
            codes, n = rows["code"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
            seen, asked = n > 0, rows.filter(pc.greater(rows["times"], 0))
            tables = [ppm.shorten(codes[seen], n[seen], order) for order in range(ppm.SHARED, ppm.ORDER + 1)]
            scores = ppm.Model(tables, shared).score(asked["code"].to_numpy().astype(np.uint64))
            return pa.RecordBatch.from_arrays(
                [asked["code"].combine_chunks(), asked["times"].combine_chunks(), pa.array(scores)], ["code", "times", "score"]
            )

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= GROUP_NGRAMS:
                rows = pa.Table.from_batches(waiting)
                groups = rows["group"].to_numpy()
                cut = int(np.searchsorted(groups, groups[-1]))
                if cut:
                    yield search(rows.slice(0, cut))
                waiting, size = rows.slice(cut).to_batches(), 0
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    none = F.lit(0).cast("long")
    group = F.shiftright("code", 8).bitwiseAND(F.lit(ppm.suffix_mask(ppm.SHARED - 1)))
    rows = counts.select("code", "n", none.alias("times")).unionByName(wanted.select("code", none.alias("n"), "times"))
    return (
        rows.withColumn("group", group).repartition("group").sortWithinPartitions("group")
        .mapInArrow(score, "code long, times long, score double")
    )


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under models learned from the training rows.

    Returns ``doc_id``, ``is_training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score`` (byte model), one row per row of ``docs``. Null texts
    count as empty: they hold only the end. Without training rows both models
    treat everything as unseen.
    """
    base = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(is_training, F.lit(False)).alias("is_training"),
        F.col(text_col).alias("text"),
    )
    training = base.where("is_training").select("text")
    ngrams = count_ngrams(training)
    known_ngrams = frequent_ngrams(ngrams)
    vocabulary = materialize(
        training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-words"
    )
    n_total, n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    floor = least_count(vocabulary, MAX_FREQUENT_WORDS)
    common = vocabulary.where(F.col("n") >= floor).toArrow()
    frequent = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = {word: float(np.log10(n + SMOOTHING)) for word, n in frequent.items()}
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        for batch in small_batches(batches):
            split = [words_of(text) for text in batch.column(3).to_pylist()]
            tokens, known, sums, rare = [], [], [], []
            for words in split:
                found = [logs[w] for w in [*words, END] if w in logs]
                others = Counter(w for w in [*words, END] if w not in logs)
                tokens.append(len(words) + 1)
                known.append(len(found))
                sums.append(sum(found))
                rare.append([{"word": w, "times": n} for w, n in others.items()])
            scores, codes, owners = known_ngrams.read([ppm.encode(words) for words in split])
            edges = np.searchsorted(owners, np.arange(len(split) + 1))
            codes = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(codes.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(sums, pa.float64()), pa.array(scores), pa.array(rare, rare_type), codes],
                ["row", "doc_id", "is_training", "n_tokens", "known", "sum", "score", "rare", "codes"],
            )

    scored = materialize(
        base.select(F.monotonically_increasing_id().alias("row"), "doc_id", "is_training", "text").mapInArrow(
            score,
            f"row long, doc_id {id_type}, is_training boolean, n_tokens long, known long, sum double, score double, "
            "rare array<struct<word:binary,times:long>>, codes array<long>",
        ),
        "lm-scores",
    )
    seen = F.coalesce("n", F.lit(0))
    rare_words = scored.select("row", F.inline("rare")).join(vocabulary.where(F.col("n") < floor), "word", "left").select(
        "row", (F.col("times") * F.log10(seen + SMOOTHING)).alias("word_score"),
        F.when(seen > 0, F.col("times")).otherwise(0).alias("known_words"), F.lit(0.0).alias("ngram_score"),
    )
    codes = scored.select("row", F.explode("codes").alias("code"))
    wanted = codes.groupBy("code").agg(F.count(F.lit(1)).alias("times"))
    ngram_scores = materialize(score_ngrams(wanted, ngrams), "lm-ngram-scores")
    rare_ngrams = join_lookup(codes, ngram_scores, "code", "times").select(
        "row", F.lit(0.0).alias("word_score"), F.lit(0).cast("long").alias("known_words"), F.col("score").alias("ngram_score")
    )
    rest = rare_words.unionByName(rare_ngrams).groupBy("row").agg(
        *[F.sum(name).alias(name) for name in ("word_score", "known_words", "ngram_score")]
    )
    scale = float(np.log10(n_total + SMOOTHING * (n_words + 1)))
    return scored.drop("rare", "codes").join(rest, "row", "left").select(
        "doc_id", "is_training", "n_tokens",
        (F.col("known") + F.coalesce("known_words", F.lit(0))).alias("n_known"),
        F.lit(n_total).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("word_score", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("ngram_score", F.lit(0.0))).alias("score"),
    )
