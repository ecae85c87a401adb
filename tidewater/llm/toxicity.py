"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

Features are the distinct words, word pairs and pairs with one word between, hashed
into a fixed number of slots. Labelled documents are dealt into groups; each group
learns on its own with per-coordinate rates and L1 sparsity, and the groups' states are
averaged after each round. The non-zero weights are few and go to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored, without
from tidewater.llm.words import in_chunks

# Odd 64-bit multipliers that mix word hashes into feature slots.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F], np.uint64)


@dataclass(frozen=True)
class Ftrl:
    """Learning parameters. There are 2**bits feature slots, half for single words; word
    pairs, which memorise single documents easily, enter with value ``pair``. At most
    about ``max_rows`` labelled documents are used (all, if there are fewer)."""
    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    pair: float = 0.3
    rounds: int = 4
    groups: int = 6
    max_rows: int = 30_000


def _slots(h: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of words (lower half), of neighbours and of words two apart (upper half)."""
    down, half = np.uint64(65 - bits), np.uint64(1 << (bits - 1))
    return ((h * MIX[0]) >> down, ((h[:-1] * MIX[1] + h[1:] * MIX[2]) * MIX[0] >> down) + half,
            ((h[:-2] * MIX[3] + h[2:] * MIX[4]) * MIX[0] >> down) + half)


def _values(slots: np.ndarray, p: Ftrl) -> np.ndarray:
    return np.where((slots >= 1 << (p.bits - 1)) & (slots < 1 << p.bits), p.pair, 1.0)


def _learn(p: Ftrl, start: tuple[np.ndarray, np.ndarray]):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        labels, docs = part["y"].to_numpy(), []
        for _, h, ends in in_chunks(part["text"]):
            docs += [np.unique(np.concatenate(_slots(x, p.bits))).astype(np.int32) for x in np.split(h, ends[:-1])]
        z, n = np.zeros((1 << p.bits) + 1), np.zeros((1 << p.bits) + 1)
        z[start[0]], n[start[0]] = start[1]
        bias = np.array([1 << p.bits])
        for doc, y in zip(docs, labels):
            f = np.concatenate([bias, doc])
            zf, nf, x = z[f], n[f], _values(f, p)
            w = _weights(zf, nf, p)
            w[0] = _bias(zf[0], nf[0], p)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[f] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / p.alpha * w
            n[f] = nf + g * g
        # Features that have moved little start anew in the next round; there are very many.
        at = np.flatnonzero((np.abs(z) > p.l1 / 6) | (np.arange(len(z)) == len(z) - 1))
        return pd.DataFrame({"slot": at, "z": z[at], "n": n[at]})
    return run


def _weights(z: np.ndarray, n: np.ndarray, p: Ftrl) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - p.l1, 0)
    return -shrunk / ((p.beta + np.sqrt(n)) / p.alpha + p.l2)


def _bias(z, n, p: Ftrl):
    """The bias has no sparsity term."""
    return -z / ((p.beta + np.sqrt(n)) / p.alpha + p.l2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", p: Ftrl = Ftrl()) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of the features that matter, the bias last (slot 2**bits).

    Labels with a null key or label are left out, and the highest of repeated labels
    counts; without any row every score is 0.5. The choice and order of rows follow a
    hash of the key, so a refit gives the same model.
    """
    known = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("y")).dropna()
             .groupBy("key").agg(F.max("y").alias("y")).withColumn("order", F.xxhash64("key", F.lit("ftrl"))))
    count = known.count()
    if count > p.max_rows:
        known = known.where(F.pmod("order", F.lit(1_000_003)) < int(1_000_003 * p.max_rows / count))
    groups = max(1, min(p.groups, count // 1000))
    # About max_rows labels at most: a bounded broadcast, so no text is shuffled.
    rows = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                  .join(F.broadcast(known), "key").select("order", "text", "y"), "toxicity-training")
    rows = rows.withColumn("group", F.pmod(F.shiftright("order", 20), F.lit(groups)))
    slots, state = np.empty(0, np.int64), np.empty((2, 0))
    for _ in range(p.rounds):
        got = (rows.groupBy("group").applyInPandas(_learn(p, (slots, state)), "slot long, z double, n double")
               .groupBy("slot").agg((F.sum("z") / groups).alias("z"), (F.sum("n") / groups).alias("n")).toPandas())
        slots, state = got["slot"].to_numpy(np.int64), got[["z", "n"]].to_numpy().T
    w = np.where(slots == 1 << p.bits, _bias(*state, p), _weights(*state, p)) * _values(slots, p)
    return slots[w != 0], w[w != 0]


def score_toxicity(df: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text",
                   bits: int = Ftrl.bits) -> DataFrame:
    """Every row with ``score`` (0 to 1), from its whole text alone; a null or empty text
    gets the bias. An input column named score is replaced."""
    df = without(df, ["score"])
    held = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, weights = held.value
        table = np.zeros((1 << bits) + 1)
        table[slots] = weights
        for texts in parts:
            out = np.full(len(texts), float(table[-1]))
            for first, h, ends in in_chunks(texts):
                hits = []
                for reach, f in enumerate(_slots(h, bits)):
                    at = np.flatnonzero(table[f])
                    doc = np.searchsorted(ends, at, side="right")
                    own = doc == np.searchsorted(ends, at + reach, side="right")
                    hits.append(doc[own] << bits | f[at[own]].astype(np.int64))
                hits = np.unique(np.concatenate(hits))
                out[first:first + len(ends)] += np.bincount(hits >> bits, table[hits & ((1 << bits) - 1)], len(ends))
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))
    return df.withColumn("score", score(F.col(text)))
