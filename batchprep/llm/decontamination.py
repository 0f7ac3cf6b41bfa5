"""Find benchmark items in documents, edited copies included.

Texts are read in lower case with single spaces. From the words of a text a random
walk sets out: at every step it stays on its letter or moves to the next one, as a
random function of step and letter decides. Two texts a few edits apart mostly get
back in step, so their walks differ in few places (the CGK embedding of edit distance
into Hamming distance). Samples of each walk's letters are looked up among those of
the items, and a window of the item's size around every hit is verified by exact edit
distance, many windows at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import small_batches

#: Bytes an item has at least; then steps of its walks, steps sampled, and whether walks set out from words only.
WALKS = ((80, 28, 12, True), (20, 14, 8, False), (6, 5, 4, False), (1, 1, 1, False))
#: Walks from every start, and samples taken of each.
REPEATS, SAMPLES = 2, 4
#: Items of fewer bytes than this are matched with the spaces around them.
SHORT = 50
#: Walks that set out at a time.
SLICE = 1 << 18
#: Size of the filter that passes over most samples early; a wrong hit only costs a later look-up.
FILTER_BITS = 22
#: Characters of benchmark text searched in one pass over the documents; each takes up to 100 bytes of a task's memory.
ITEMS_PER_PASS = 1_000_000
#: Windows verified at a time.
WINDOWS = 1 << 11
_MIX = np.uint32(0x9E3779B1)


def normalize(text: str | None) -> bytes:
    """Lower-case words between single spaces; nothing for a null text."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def starts_of(data: np.ndarray, words_only: bool) -> np.ndarray:
    """Where walks set out: after every single space, or at every byte."""
    if not words_only:
        return np.arange(len(data))
    return np.flatnonzero((data[:-1] == 32) & (data[1:] > 32)) + 1


def random_moves(rng: np.random.Generator, steps: int) -> np.ndarray:
    """Whether each step leaves each letter (1) or stays (0), at random, but never more than twice in a row."""
    moves = rng.integers(0, 2, (steps, 256)).astype(np.int32)
    for step in range(2, steps):
        moves[step] |= (moves[step - 1] + moves[step - 2]) == 0
    return moves


class Samples:
    """Samples of the walks over the items ``members``, sorted by hash."""

    def __init__(self, texts: list[bytes], members: list[int], steps: int, read: int, words_only: bool) -> None:
        self.steps, self.words_only = steps, words_only
        rng = np.random.default_rng(steps)
        self.moves = [random_moves(rng, steps) for _ in range(REPEATS)]
        self.reads = [[set(rng.choice(steps, read, replace=False).tolist()) for _ in range(SAMPLES)] for _ in range(REPEATS)]
        data = [np.frombuffer(b" " + texts[i] + b" ", np.uint8) for i in members]
        # A walk that may leave its item would depend on what follows there.
        starts = [s[(s > 0) & (s + steps <= len(d))] for s, d in ((starts_of(d, words_only), d) for d in data)]
        edges = np.cumsum([0, *map(len, data)])
        owners = np.repeat(np.array(members, np.int32), [len(s) for s in starts])
        offsets = np.concatenate(starts).astype(np.int32) - 1
        places = np.concatenate([s + edge for s, edge in zip(starts, edges)])
        self.tables = []
        for keys in self.walk(np.concatenate(data), places):
            order, filled = np.argsort(keys), np.zeros(1 << FILTER_BITS, bool)
            filled[keys >> np.uint32(32 - FILTER_BITS)] = True
            self.tables.append((keys[order], owners[order], offsets[order], filled))

    def walk(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For every sample, the hash of the letters it reads on the walk from each start."""
        data = np.concatenate([data, np.zeros(self.steps, np.uint8)])
        for moves, reads in zip(self.moves, self.reads):
            place = starts.astype(np.int32)
            hashes = np.zeros((SAMPLES, len(starts)), np.uint32)
            for step in range(self.steps):
                letter = data[place]
                for key, read in zip(hashes, reads):
                    if step in read:
                        key += letter
                        key *= _MIX
                place += moves[step][letter]
            yield from hashes ^ (hashes >> np.uint32(15))

    def find(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in ``data``, items and places in the items wherever samples agree."""
        every = starts_of(data, self.words_only)
        for begin in range(0, len(every), SLICE):
            starts = every[begin:begin + SLICE]
            for hashes, (keys, items, offsets, filled) in zip(self.walk(data, starts), self.tables):
                hit = np.flatnonzero(filled[hashes >> np.uint32(32 - FILTER_BITS)])
                first = np.searchsorted(keys, hashes[hit])
                times = np.searchsorted(keys, hashes[hit], "right") - first
                place = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
                yield np.repeat(starts[hit], times), items[place].astype(np.int64), offsets[place]


class Items:
    """Benchmark texts prepared for search; those without words are left out."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        kept = [(i, text) for i, text in zip(ids, map(normalize, texts)) if text]
        self.ids, self.texts = [i for i, _ in kept], [text for _, text in kept]
        members = defaultdict(list)
        for i, text in enumerate(self.texts):
            members[next(tuple(walk) for least, *walk in WALKS if len(text) >= least)].append(i)
        self.samples = [Samples(self.texts, group, *walk) for walk, group in members.items()]


def edit_distances(patterns: list[bytes], owner: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smallest edit distance of pattern ``owner[i]`` to any part of row ``i`` of ``windows``; zero bytes match nothing.

    A column of the distance table is a string of single-bit differences, 64 to a number
    (Myers' algorithm in blocks), and all rows of ``windows`` take each step together.
    """
    sizes = np.array([len(p) for p in patterns], np.int64)
    blocks = -(-int(sizes.max()) // 64)
    masks = np.zeros((blocks, len(patterns) * 256), np.uint64)
    for i, pattern in enumerate(patterns):
        places = np.arange(len(pattern))
        letters = np.frombuffer(pattern, np.uint8).astype(np.int64)
        np.bitwise_or.at(masks, (places // 64, i * 256 + letters), np.uint64(1) << (places % 64).astype(np.uint64))
    one, last = np.uint64(1), (sizes[owner] - 1) // 64
    end = ((sizes[owner] - 1) % 64).astype(np.uint64)
    tops = [np.where(last == b, end, np.uint64(63)) for b in range(blocks)]
    plus = np.full((blocks, len(owner)), ~np.uint64(0))
    minus = np.zeros((blocks, len(owner)), np.uint64)
    distance = sizes[owner].copy()
    best = distance.copy()
    for letters in windows.T:
        place = owner * 256 + letters
        rise = fall = np.zeros(len(owner), np.uint64)
        for b in range(blocks):
            match, up, down = masks[b][place], plus[b], minus[b]
            vertical = match | down
            match |= fall
            diagonal = (((match & up) + up) ^ up) | match
            grow, shrink = down | ~(diagonal | up), up & diagonal
            rise_out, fall_out = (grow >> tops[b]) & one, (shrink >> tops[b]) & one
            distance += np.where(last == b, rise_out.astype(np.int64) - fall_out.astype(np.int64), 0)
            grow, shrink = grow << one | rise, shrink << one | fall
            plus[b], minus[b] = shrink | ~(vertical | grow), grow & vertical
            rise, fall = rise_out, fall_out
        np.minimum(best, distance, out=best)
    return best


def find_items(docs: list[str | None], items: Items, max_share: float) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, first word of the window, distance) of the best match of every item in every document."""
    texts = [b" " + normalize(text) + b" " for text in docs]
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    # Bytes that edits may add to an item or take from it.
    slack = np.array([1 + int(max_share * len(text)) for text in items.texts])
    # Windows verified together need about as many steps if items go by length.
    by_length = np.argsort([len(text) for text in items.texts], kind="stable")
    rank = np.argsort(by_length)
    numbers = [np.zeros(0, np.int64)]
    for samples in items.samples:
        for start, item, offset in samples.find(data):
            doc = np.searchsorted(edges, start, "right") - 1
            # Windows that nearly coincide are verified as one.
            place = (start - offset - edges[doc]) // slack[item]
            numbers.append(np.unique(((rank[item] * len(texts) + doc) << 32) + place + (1 << 31)))
    every = np.unique(np.concatenate(numbers))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for begin in range(0, len(every), WINDOWS):
        windows = every[begin:begin + WINDOWS]
        item, doc = np.divmod(windows >> 32, len(texts))
        item = by_length[item]
        first = ((windows & 0xFFFFFFFF) - (1 << 31)) * slack[item]
        members, owner = np.unique(item, return_inverse=True)
        # Short items count as whole words only, not as parts of longer ones.
        patterns = [b" " + text + b" " if len(text) < SHORT else text for text in (items.texts[i] for i in members)]
        sizes = np.array([len(items.texts[i]) for i in members])[owner] + 3 * slack[item]
        steps = np.arange(sizes.max())
        places = (first - slack[item])[:, None] + steps
        inside = (places >= 0) & (places < np.diff(edges)[doc][:, None] - 1) & (steps < sizes[:, None])
        letters = np.where(inside, data[np.clip(places + edges[doc][:, None], 0, len(data) - 1)], 0)
        distance = edit_distances(patterns, owner, letters)
        for i in np.flatnonzero(distance <= max_share * np.array([len(items.texts[i]) for i in members])[owner]).tolist():
            pair, found = (int(doc[i]), int(item[i])), (int(distance[i]), int(first[i]))
            best[pair] = min(best.get(pair, found), found)
    for (d, item), (distance, place) in best.items():
        yield d, item, max(0, texts[d].count(b" ", 0, max(0, place)) - 1), distance


def contaminated(
    docs: DataFrame, benchmark: DataFrame, max_share: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``first_word``, ``distance``.

    An item counts as found where some passage is within ``max_share`` of the item's
    length in edits, both in lower case with single spaces. Exact
    copies are always found, and nearly all edited ones. Null texts hold nothing; repeated
    rows are reported once each. Large benchmarks are searched in several passes, so what
    travels to the executors stays bounded.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, first_word long, distance long"
    wanted = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    passes = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEMS_PER_PASS
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        items = Items([r["item_id"] for r in part], [r["text"] for r in part])
        if items.ids:
            found = found.unionByName(_search(docs.select(id_col, text_col), items, max_share, schema))
    return found


def _search(docs: DataFrame, items: Items, max_share: float, schema: str) -> DataFrame:
    item_ids = pa.array(items.ids)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            rows = list(find_items(batch.column(1).to_pylist(), items, max_share))
            doc, item, first, distance = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), item_ids.take(pa.array(item, pa.int64())),
                 pa.array(first, pa.int64()), pa.array(distance, pa.int64())],
                ["doc_id", "item_id", "first_word", "distance"],
            )

    return docs.mapInArrow(search, schema)
