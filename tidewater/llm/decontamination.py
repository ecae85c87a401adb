"""Find benchmark passages that leaked into documents, edits included.

A random walk over a text's words (at each step a hash of the current word decides
whether to move on) embeds edit distance into Hamming distance: after an edit, two walks
soon fall into step again. A few sampled steps of a walk make a hash key. Items and
item-sized windows of documents with an equal key are compared exactly, by the edit
distance in words between the item and its best place nearby. Walks are repeated until
edited copies of the items themselves are found often enough. A long item is looked for by
pieces and compared as a whole; a very short one counts only as an exact copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import without
from tidewater.llm.words import in_chunks, word_hashes

LEAKS = "leaks"
SAMPLED = 3
FILTER_BITS = 22
PIECE = 128  # words of the longest window that is looked for


@dataclass
class Walk:
    """One table of keys: for windows of ``size`` words, keys of all windows of the pieces."""
    size: int
    multipliers: np.ndarray
    steps: np.ndarray
    keys: np.ndarray = None
    places: np.ndarray = None
    maybe: np.ndarray = None


class Pieces:
    """The items' words in a row, each piece followed by blanks that no walk leaves."""

    def __init__(self, items: list[np.ndarray]):
        self.item, self.offset, self.words = [], [], []
        for i, h in enumerate(items):
            # Pieces of equal length, the last one at the item's end; a short item is one.
            n = -(-len(h) // PIECE)
            for start in np.linspace(0, max(len(h) - PIECE, 0), n).astype(int):
                self.item.append(i)
                self.offset.append(start)
                self.words.append(h[start:start + PIECE])
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.first = np.cumsum(self.sizes + PIECE) - self.sizes - PIECE
        blank = np.zeros(PIECE, np.uint64)
        self.pool = np.concatenate([x for w in self.words for x in (w, blank)] + [blank])
        self.item, self.offset = np.array(self.item, np.int64), np.array(self.offset, np.int64)

    def starts(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The item that each place of the pool belongs to, and its word there."""
        piece = np.searchsorted(self.first, places, side="right") - 1
        return self.item[piece], self.offset[piece] + places - self.first[piece]


def _keys(h: np.ndarray, starts: np.ndarray, walk: Walk) -> np.ndarray:
    """The key of the window at each start: the walk's words at the sampled steps. h needs
    walk.size more words after the last start."""
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for j, m in enumerate(walk.multipliers):
        word = h[at]
        if j in walk.steps:
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
        at += ((word * m) >> np.uint64(63)).astype(np.int64)
    return (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def _embed(h: np.ndarray, starts: np.ndarray, walk: Walk) -> np.ndarray:
    """The walk's words at all steps, one row per start."""
    at, out = starts.copy(), np.empty((len(starts), len(walk.multipliers)), np.uint64)
    for j, m in enumerate(walk.multipliers):
        out[:, j] = h[at]
        at += ((out[:, j] * m) >> np.uint64(63)).astype(np.int64)
    return out


def _stride(size: int) -> int:
    return max(size // 4, 1)


def _new_walk(size: int, pieces: Pieces, random: np.random.Generator) -> Walk:
    """A walk is at most three quarters of a window long and documents are probed every
    quarter, so an unedited item always meets itself."""
    length = max(size - _stride(size), 1)
    steps = np.sort(random.choice(length, min(SAMPLED, length), replace=False))
    walk = Walk(size, random.integers(1, 2 ** 63, length, dtype=np.uint64) | np.uint64(1), steps)
    own = np.flatnonzero((size <= pieces.sizes) & (pieces.sizes < 2 * size))
    places = np.concatenate([pieces.first[i] + np.arange(pieces.sizes[i] - length + 1) for i in own])
    keys = _keys(pieces.pool, places, walk)
    order = np.argsort(keys, kind="stable")
    walk.keys, walk.places = keys[order], places[order]
    walk.maybe = np.zeros(1 << FILTER_BITS, bool)
    walk.maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
    return walk


def _candidates(h: np.ndarray, walks: list[Walk], pieces: Pieces) -> np.ndarray:
    """Distinct (item, place where it would start) for all windows of h with a known key, in order."""
    found = [np.empty((0, 2), np.int64)]
    padded = np.concatenate([h, np.zeros(max((w.size for w in walks), default=0) + 1, np.uint64)])
    for walk in walks:
        starts = np.arange(0, len(h), _stride(walk.size))
        keys = _keys(padded, starts, walk)
        hit = np.flatnonzero(walk.maybe[keys >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(walk.keys, keys[hit], side=s) for s in ("left", "right"))
        many = high - low
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        # Windows of one item agree at most steps of the walk, chance matches only where sampled.
        own = np.repeat(np.arange(len(hit)), many)
        near = (_embed(padded, starts[hit], walk)[own] == _embed(pieces.pool, walk.places[at], walk)).mean(axis=1) >= 0.5
        at, own = at[near], own[near]
        item, word = pieces.starts(walk.places[at])
        found.append(np.stack([item, starts[hit[own]] - word], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def edits_to_fit(item: np.ndarray, place: np.ndarray) -> int:
    """Fewest word edits that turn the item into some stretch of the place."""
    column = np.arange(len(place) + 1)
    row = np.zeros(len(place) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (place != word)]))
        row = np.minimum.accumulate(new - column) + column
    return int(row.min())


def _edited(item: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """A copy with random words replaced, dropped or put in."""
    out = list(item)
    for _ in range(edits):
        at, kind = random.integers(len(out)), random.integers(3)
        out[at:at + (kind != 2)] = [] if kind == 1 else [random.integers(2 ** 63)]
    return np.array(out, np.uint64)


def _plan(pieces: Pieces, similarity: float, recall: float) -> list[Walk]:
    """Walks for each size class of pieces, until edited copies at the limit are found."""
    random, walks = np.random.Generator(np.random.PCG64(11)), []
    for size in sorted({1 << (int(n).bit_length() - 1) for n in pieces.sizes}):
        own = np.flatnonzero((size <= pieces.sizes) & (pieces.sizes < 2 * size))
        tried = [(pieces.item[i], np.concatenate([np.zeros(random.integers(2 * size), np.uint64),
                                                  _edited(pieces.words[i], int(pieces.sizes[i] * (1 - similarity) + 1e-9), random)]))
                 for i in np.resize(own, 200)]
        missed, mine = tried, []
        while not mine or len(missed) > (1 - recall) * len(tried):
            walk = _new_walk(size, pieces, random)
            missed = [(i, h) for i, h in missed if i not in _candidates(h, [walk], pieces)[:, 0]]
            mine.append(walk)
        walks += mine
    return walks


def _run_keys(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n words."""
    key = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for j in range(n):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[j:j + len(key)]
    return key


def _exact(h: np.ndarray, short: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """(item, first word) of every exact copy of a short item."""
    for n, (keys, owners) in short.items():
        found = _run_keys(h, n)
        for at in np.flatnonzero(np.isin(found, keys)):
            for i in owners[keys == found[at]]:
                yield int(i), int(at)


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", similarity: float = 0.8, recall: float = 0.95, min_words: int = 8,
               block: int = 1 << 24) -> DataFrame:
    """Every row with ``leaks``: an array of {item, edits, words, start} for each benchmark
    item found in its whole text with at most ``(1 - similarity) * words`` word edits.

    Words are compared without case and punctuation. Items of fewer than ``min_words``
    words count only as exact copies, since a few edits would make them anything. Items
    with a null id or text, or without words, are not searched. Null and empty texts hold
    no leak; repeated rows each get theirs. A benchmark of more than ``block`` characters
    is searched in blocks of about that many, each with an index in proportion to its
    length. An input column named leaks is replaced.
    """
    df = without(df, [LEAKS])
    spark = df.sparkSession
    wanted = benchmark.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    blocks = max(1, -(-wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // block))
    found = []
    for b in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).distinct().orderBy("id", "text").toPandas()
        found.append(_search(spark, rows, similarity, recall, min_words)(F.col(text)))
    for b, c in enumerate(found):
        df = df.withColumn(f"__leaks{b}", c)
    each = [F.arrays_zip(*[F.col(f"__leaks{b}.{n}").alias(n) for n in ("item", "edits", "words", "start")])
            for b in range(blocks)]
    return df.withColumn(LEAKS, F.concat(*each)).drop(*[f"__leaks{b}" for b in range(blocks)])


def _search(spark, rows: pd.DataFrame, similarity: float, recall: float, min_words: int):
    hashed = [word_hashes([t])[0] for t in rows["text"]]
    pieces = Pieces([h if len(h) >= min_words else h[:0] for h in hashed])
    short = {}
    for n in {len(h) for h in hashed if 0 < len(h) < min_words}:
        owners = np.array([i for i, h in enumerate(hashed) if len(h) == n])
        short[n] = np.array([_run_keys(hashed[i], n)[0] for i in owners]), owners
    held = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), hashed, pieces, short, _plan(pieces, similarity, recall)))

    def in_texts(h: np.ndarray, ends: np.ndarray) -> list[tuple]:
        """(text, item, edits, start) of every leak."""
        ids, items, pieces, short, walks = held.value
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, at in _exact(h, short):
            doc = int(np.searchsorted(ends, at, side="right"))
            first = int(ends[doc - 1]) if doc else 0
            if at + len(items[i]) <= ends[doc]:
                best[doc, i] = min(best.get((doc, i), (0, at - first)), (0, at - first))
        near = _candidates(h, walks, pieces)
        # Candidates of one item that start close together are one place to look at.
        sizes = np.array([len(x) for x in items])
        new = np.flatnonzero((np.diff(near[:, 0], prepend=-1) != 0) | (np.diff(near[:, 1], prepend=0) > sizes[near[:, 0]] // 2))
        for a, b in zip(new, [*new[1:], len(near)]):
            i, size = near[a, 0], sizes[near[a, 0]]
            slack = int(size * (1 - similarity) + 1e-9)
            low, high = max(near[a, 1] - slack, 0), min(near[b - 1, 1] + size + slack, len(h))
            for doc in range(np.searchsorted(ends, low, side="right"), np.searchsorted(ends, high - 1, side="right") + 1):
                first = ends[doc - 1] if doc else 0
                place = h[max(low, first):min(high, ends[doc])]
                # Each word of the item that the place lacks is an edit.
                if len(place) < size - slack or np.isin(items[i], place).sum() < size - slack:
                    continue
                edits = edits_to_fit(items[i], place)
                if edits <= slack:
                    found = (edits, int(max(near[a, 1], first) - first))
                    best[doc, i] = min(best.get((doc, i), found), found)
        return [(doc, i, *v) for (doc, i), v in sorted(best.items())]

    @F.pandas_udf("item array<long>, edits array<int>, words array<int>, start array<long>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids, items, *_ = held.value
        for texts in parts:
            out = [([], [], [], []) for _ in range(len(texts))]
            for first, h, ends in in_chunks(texts):
                for doc, i, edits, start in in_texts(h, ends):
                    for column, v in zip(out[first + doc], (int(ids[i]), edits, len(items[i]), start)):
                        column.append(v)
            yield pd.DataFrame(out, columns=["item", "edits", "words", "start"])
    return search
