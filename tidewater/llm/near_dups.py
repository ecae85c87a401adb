"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's word shingles, a second one gives the values, and
circular shifts of the second produce every signature coordinate. Bands of coordinates
propose pairs; exact Jaccard similarity of the full sets confirms them.

Documents with equal sets are one class from the start. A class is first compared only
with one centre per band bucket; after that, only pairs that would join two different
components are left to compare, so large groups of copies don't expand into all pairs
and still no link between components is missed. Of those, parity bits rule out most that
are not similar enough: every place where the bits of two sets differ proves a shingle
that only one of them has, so no similar pair is ever ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.components import components
from tidewater.llm.hash_filter import HashFilter
from tidewater.llm.words import UNSPACED, in_chunks, word_hashes
from tidewater.operators.joins import bounded_broadcast

# Both permutations act on this many places.
PLACES_BITS = 20
BANDS, ROWS = 40, 6
# Each shingle flips one of this many parity bits of its set (a power of two).
PARITY_BITS = 2048
# A band bucket has one centre; equal buckets get this many different ones.
CENTRES = 4
# All pairs of a bucket are compared once they number at most FEW per member, or after
# this many turns with other centres.
FEW, MORE_TURNS = 8, 1
# Odd multipliers that mix 64-bit hashes.
M1, M2, M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
S = np.uint64(29)


def shingles(h: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of n words; a shorter text is one run."""
    if not len(h):
        return h
    n = min(n, len(h))
    out = h[:len(h) - n + 1] * M1
    for i in range(1, n):
        out = (out ^ (out >> S)) * M2 + h[i:len(h) - n + 1 + i]
    out = (out ^ (out >> S)) * M3
    return np.unique(out)


def _each(texts: pd.Series) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    for _, h, ends in in_chunks(texts, UNSPACED):
        yield from np.split(h, ends[:-1])


def _second_permutation() -> np.ndarray:
    """Row i holds the second permutation from place i on: its first BANDS * ROWS circular shifts."""
    values = np.random.Generator(np.random.PCG64(7)).permutation(1 << PLACES_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:BANDS * ROWS]]), BANDS * ROWS)


def _signature(found: np.ndarray, shifted: np.ndarray) -> np.ndarray:
    places = ((found * M2) >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
    out = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for a in range(0, len(places), 2048):
        np.minimum(out, shifted[places[a:a + 2048]].min(axis=0), out=out)
    return out


def _parities(n_words: int):
    @F.pandas_udf("array<long>")
    def parities(texts: pd.Series) -> pd.Series:
        """One bit per place: whether an odd number of the text's shingles falls there."""
        out = []
        for h in _each(texts):
            places = ((shingles(h, n_words) * M3) >> np.uint64(32)) % np.uint64(PARITY_BITS)
            odd = np.bincount(places.astype(np.int64), minlength=PARITY_BITS) & 1
            out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        return pd.Series(out, dtype=object)
    return parities


def _may_be_similar(n: str, other_n: str, parities: str, other_parities: str, percent: int) -> Column:
    """False only if the parity bits prove that two sets are less than ``percent`` similar.

    With d shingles in one set only and s in both sizes together, the similarity is
    (s - d) / (s + d), and d is at least the number of places where the parities differ.
    """
    differing = reduce(add, [F.bit_count(F.col(parities)[i].bitwiseXOR(F.col(other_parities)[i]))
                             for i in range(PARITY_BITS // 64)])
    return differing * (100 + percent) <= (F.col(n) + F.col(other_n)) * (100 - percent)


def _sketcher(n_words: int):
    @F.pandas_udf("set binary, n_shingles long, bands array<long>")
    def sketch(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Fingerprint of the shingle set, its size, and one hash per band."""
        shifted = _second_permutation()
        salt = (np.arange(BANDS, dtype=np.uint64) + np.uint64(1)) * M3
        for texts in parts:
            rows = []
            for h in _each(texts):
                found = shingles(h, n_words)
                if not len(found):
                    rows.append((None, 0, None))
                    continue
                mixed = (found ^ (found >> S)) * M2
                band = salt.copy()
                for r in _signature(found, shifted).reshape(BANDS, ROWS).T.astype(np.uint64):
                    band = (band ^ (band >> S)) * M1 + r * M2
                rows.append((found.sum().tobytes() + mixed.sum().tobytes(), len(found), band.view(np.int64)))
            yield pd.DataFrame(rows, columns=["set", "n_shingles", "bands"])
    return sketch


def _confirmed(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = (None, None)
        for part in parts:
            keep = np.zeros(len(part), bool)
            for i, (b, y, h) in enumerate(zip(part["b"], part["text_b"], _each(part["text_a"]))):
                if b != last[0]:
                    last = (b, shingles(word_hashes([y], UNSPACED)[0], n_words))
                own = shingles(h, n_words)
                common = len(np.intersect1d(own, last[1], assume_unique=True))
                keep[i] = 100 * common >= percent * (len(own) + len(last[1]) - common)
            yield part.loc[keep, ["a", "b"]]
    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a binary, b binary")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = 2,
                    percent: int = 80) -> DataFrame:
    """One row per input row: ``row`` (hash of key and text), ``key``, ``n_shingles``,
    ``component_id`` (the smallest key it reaches over links) and ``kept``.

    Rows are linked when 100 * common >= percent * union of their distinct word
    n-grams. Texts without words have no shingles, link with nothing and are kept. A row
    with a null key counts, but never names a component of rows with keys; repeated rows
    are equal texts. Other input columns are ignored.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    sketched = stored(rows.withColumn("s", _sketcher(n_words)("text")).select("row", "key", "s.*"), "sketches")
    classes = (sketched.where("set is not null").groupBy("set")
               .agg(F.min("key").alias("first_key"), F.min("row").alias("row"), F.first("n_shingles").alias("n"),
                    F.first("bands").alias("bands")))
    classes = stored(classes, "shingle-sets")

    # Most bands occur once. Bare hashes are counted first, and only members that pass a
    # filter of the repeated ones carry their set into a shuffle.
    repeated = stored(classes.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("m"))
                      .where("m > 1").select("band"), "repeated-bands")
    members = classes.withColumn("at", HashFilter(repeated).may_hold_at("bands")).select("set", "n", "bands", F.explode("at").alias("i"))
    members = members.select("set", "n", "i", F.get("bands", "i").alias("band"))
    # Fingerprints are evenly spread, so the smallest one read from another byte on is a fair
    # draw that needs no column of its own in the shuffle.
    members = members.withColumn("from", 1 + F.col("i") % CENTRES * (16 // CENTRES)).drop("i")
    turned = F.expr("concat(substring(set, from), substring(set, 1, from - 1))")
    centres = (members.groupBy("band").agg(F.min(F.struct(turned.alias("turned"), "n", "from")).alias("c"),
                                           F.count(F.lit(1)).alias("m")).where("m > 1").select("band", "c.*"))
    centres = centres.select("band", F.expr("concat(substring(turned, 18 - from), substring(turned, 1, 17 - from))").alias("b"),
                             F.col("n").alias("n_b"))
    near = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")
    shared = stored(members.drop("from").join(centres, "band"), "shared-bands")
    first = stored(shared.where((F.col("set") != F.col("b")) & near)
                   .select(F.greatest("set", "b").alias("a"), F.least("set", "b").alias("b")).distinct(),
                   "candidate-pairs")

    def texts_of(sets: DataFrame) -> DataFrame:
        wanted = classes.join(sets.distinct(), "set").select("row", "set")
        return rows.select("row", "text").join(bounded_broadcast(wanted), "row").groupBy("set").agg(
            F.first("text").alias("text"))

    wanted = shared.select("set")
    texts = stored(texts_of(wanted), "candidate-texts")
    links = stored(_confirmed(first, texts, n_words, percent), "links")
    roots = stored(components(links), "roots")
    compared = first

    # What is left are bucket mates in different components. Members outside a bucket's
    # largest component meet other centres of it, a new one per band and turn, until the
    # pairs left are few or none of them links; those are all compared.
    for turn in range(MORE_TURNS + 1):
        placed = (shared.select("band", "set", "n").join(roots.withColumnRenamed("node", "set"), "set", "left")
                  .withColumn("root", F.coalesce("root", "set")))
        per_root = placed.groupBy("band", "root").agg(
            F.count(F.lit(1)).alias("m"), F.min(F.struct(F.xxhash64("set", "band", F.lit(turn)), "set", "n")).alias("c"))
        mains = (per_root.groupBy("band").agg(F.max_by(F.struct("root", "c"), "m").alias("main"), F.sum("m").alias("all"),
                                              F.max("m").alias("most"), F.count(F.lit(1)).alias("roots")).where("roots > 1"))
        mains = stored(mains.select("band", F.col("main.root").alias("main"), F.col("main.c.set").alias("centre"),
                                    F.col("main.c.n").alias("n_b"), (F.col("all") * (F.col("all") - F.col("most"))).alias("cost"),
                                    "all"), "mixed-bands")
        cost, size = mains.agg(F.sum("cost"), F.sum("all")).first()
        if not size:
            break
        last = turn == MORE_TURNS or cost <= FEW * size
        mixed = placed.join(mains, "band")
        others = mixed.where("root <> main")
        if last:
            mixed = stored(mixed.drop("n_b"), "mixed-members")
            parities = (texts.join(mixed.select("set").distinct(), "set", "left_semi")
                        .select("set", _parities(n_words)("text").alias("parities")))
            mixed = stored(mixed.join(stored(parities, "parities"), "set"), "mixed-members")
            others = mixed.where("root <> main").select(
                "band", F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b"),
                F.col("parities").alias("parities_b"))
            pairs = (mixed.join(others, "band")
                     .where((F.col("root") != F.col("root_b")) & near & ((F.col("root") == F.col("main")) | (F.col("b") < F.col("set")))
                            & _may_be_similar("n", "n_b", "parities", "parities_b", percent)))
        else:
            pairs = others.withColumnRenamed("centre", "b").where(near)
        pairs = stored(pairs.select(F.greatest("set", "b").alias("a"), F.least("set", "b").alias("b")).distinct()
                       .join(compared, ["a", "b"], "left_anti"), "candidate-pairs")
        added = stored(_confirmed(pairs, texts, n_words, percent), "links")
        if not added.isEmpty():
            links, compared = links.union(added), compared.union(pairs)
            roots = stored(components(links), "roots")
        if last:
            break

    grouped = classes.select("set", "first_key").join(roots.withColumnRenamed("node", "set"), "set", "left")
    grouped = stored(grouped.select("set", "first_key", F.coalesce("root", "set").alias("root")), "grouped")
    least = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    found = grouped.join(least, "root").select("set", "component_id")
    return (sketched.drop("bands").join(found, "set", "left")
            .select("row", "key", "n_shingles",
                    F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The input rows without near-duplicates: exactly one row of each component stays,
    the one with the smallest key. Rows without words all stay, once per distinct row."""
    kept = near_duplicates(df, key, text, n_words, percent).where("kept").select(F.col("row").alias("__row")).distinct()
    rows = df.withColumn("__row", F.xxhash64(key, text)).join(kept, "__row", "left_semi")
    one = Window.partitionBy("__row").orderBy(F.col(key))
    return rows.withColumn("__i", F.row_number().over(one)).where("__i = 1").drop("__row", "__i")
