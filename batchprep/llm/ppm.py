"""Prediction by partial matching: a byte model with escapes and symbol exclusion.

The model is a trie of byte contexts, stored as one sorted table of n-grams per
context length. A byte is coded in the longest context that is known. If it was
never seen there, an escape is paid, the symbols of that context are excluded, and
the next shorter context is tried.

An n-gram's score depends only on n-grams whose contexts end alike. So the long
levels can be built for one group of context ends at a time, over short levels that
all groups share, and give the scores of the whole trie.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Longest context in bytes.
ORDER = 5
END = b"\n"
#: Count that every symbol of a context gives to the escape.
ESCAPE = 0.5
#: Bytes handled at a time, so memory does not grow with the text.
SLICE = 1 << 18
#: Context lengths whose levels all groups of n-grams share; a group's contexts agree in as many bytes.
SHARED = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def encode(words: list[bytes]) -> bytes:
    """A text as the model reads it: words between single spaces, one end mark, and a fresh context before."""
    return END * ORDER + b" ".join(words) + END


def ngram_codes(data: np.ndarray) -> np.ndarray:
    """Every byte with its ``ORDER`` predecessors as one number, the byte itself lowest."""
    codes = data[ORDER:].astype(np.uint64)
    for back in range(1, ORDER + 1):
        codes |= data[ORDER - back:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return codes


def suffix_mask(order: int) -> int:
    """Mask that keeps a byte and its last ``order`` predecessors."""
    return (1 << 8 * (order + 1)) - 1


def shorten(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams with ``order`` predecessors, and their counts, from longer ones."""
    short, owner = np.unique(codes & np.uint64(suffix_mask(order)), return_inverse=True)
    return short, np.bincount(owner, counts, len(short))


class Index:
    """Positions of sorted unique keys: one hash slot each, binary search for the few that lost theirs."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        slot = (keys * _MIX) >> self.shift
        self.slots[slot] = np.arange(len(keys))
        self.lost = np.flatnonzero(self.slots[slot] != np.arange(len(keys)))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of every wanted key, or -1."""
        if not len(self.keys):
            return np.full(len(wanted), -1)
        place = self.slots[(wanted * _MIX) >> self.shift].astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != wanted)
        place[missed] = -1
        if len(self.lost):
            rest = wanted[missed]
            near = self.lost[np.minimum(np.searchsorted(self.keys[self.lost], rest), len(self.lost) - 1)]
            place[missed] = np.where(self.keys[near] == rest, near, -1)
        return place


class Level:
    """All n-grams with one context length."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, shorter: Level | None) -> None:
        order = np.argsort(codes)
        codes, self.counts = codes[order], counts[order].astype(float)
        self.ngrams = Index(codes)
        contexts, owner = np.unique(codes >> np.uint64(8), return_inverse=True)
        self.contexts = Index(contexts)
        self.total = np.bincount(owner, self.counts, len(contexts))
        self.kinds = np.bincount(owner, minlength=len(contexts)).astype(float)
        #: log10 probability of each n-gram's last byte when nothing is excluded.
        self.direct = np.log10((self.counts - ESCAPE) / self.total[owner])
        #: Count that the symbols of each context have in the next shorter context.
        self.excluded = np.zeros(len(contexts))
        if shorter is not None and len(codes):
            below = shorter.ngrams.find(codes & np.uint64(shorter.mask))
            self.excluded = np.bincount(owner, shorter.counts[below], len(contexts))
        self.mask = 0


class Model:
    """Byte model from n-gram counts per context length, shortest first, on top of the levels ``shared``."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]], shared: Iterable[Level] = ()) -> None:
        self.levels = list(shared)
        for codes, counts in tables:
            level = Level(codes.astype(np.uint64), counts, self.levels[-1] if self.levels else None)
            level.mask = suffix_mask(len(self.levels))
            self.levels.append(level)

    def score(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each n-gram's last byte."""
        top = self.levels[-1]
        place = top.ngrams.find(codes)
        scores = np.where(place >= 0, top.direct[place] if len(top.direct) else 0.0, 0.0)
        pending = np.flatnonzero(place < 0)
        gone_total, gone_kinds = np.zeros(len(pending)), np.zeros(len(pending))
        for level in reversed(self.levels):
            if not len(pending):
                return scores
            code = codes[pending] & np.uint64(level.mask)
            context, ngram = level.contexts.find(code >> np.uint64(8)), level.ngrams.find(code)
            known = context >= 0
            if known.any():
                kinds = np.where(known, level.kinds[context] - gone_kinds, 0.0)
                total = np.where(known, level.total[context] - gone_total, 0.0)
                weight = np.where(ngram >= 0, level.counts[ngram] - ESCAPE, ESCAPE * kinds)
                # A context whose symbols are all excluded is passed without a cost.
                paid = weight > 0
                scores[pending[paid]] += np.log10(weight[paid] / total[paid])
                gone_total = np.where(known, level.excluded[context], gone_total)
                gone_kinds = np.where(known, level.kinds[context], gone_kinds)
            rest = ngram < 0
            pending, gone_total, gone_kinds = pending[rest], gone_total[rest], gone_kinds[rest]
        scores[pending] -= np.log10(np.maximum(256 - gone_kinds, 1))
        return scores


class Frequent:
    """Known log10 probabilities of some n-grams, to be looked up while texts are read."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(codes)
        self.index, self.scores = Index(codes[order]), scores[order]

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum of the known scores of every encoded text, then all other n-grams with the texts they are in.

        Several short texts, or a slice of a long one, are read at a time. The other n-grams are in text order.
        """
        totals, group, size = np.zeros(len(texts)), [], 0
        others, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, text in enumerate(texts):
            group.append(i)
            size += len(text)
            if size >= SLICE or i == len(texts) - 1:
                data = np.frombuffer(b"".join(texts[j] for j in group), np.uint8)
                ends = np.cumsum([len(texts[j]) for j in group])
                for start in range(ORDER, len(data), SLICE):
                    stop = min(len(data), start + SLICE)
                    codes = ngram_codes(data[start - ORDER:stop])
                    place = np.arange(start, stop)
                    owner = np.searchsorted(ends, place, "right")
                    # The context put before each text is not part of it.
                    inside = place - (ends - [len(texts[j]) for j in group])[owner] >= ORDER
                    found = self.index.find(codes)
                    known, other = inside & (found >= 0), inside & (found < 0)
                    totals[group] += np.bincount(owner[known], self.scores[found[known]], len(group))
                    others.append(codes[other])
                    owners.append(owner[other] + group[0])
                group, size = [], 0
        return totals, np.concatenate(others), np.concatenate(owners)
