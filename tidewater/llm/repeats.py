"""Remove every byte that lies in a long string occurring twice in the corpus.

Each window of ``length`` bytes is known by the smallest hash of the short strings inside
it, so equal windows always meet under the same hash, and neighbouring windows mostly
share one: a run of them travels as one string. Runs whose hash occurs once hold nothing
repeated, unless they repeat themselves. Equal runs are counted; where different runs meet, a Burrows-Wheeler transform
of them is searched breadth first: intervals are extended backwards, which yields the
common prefixes of neighbouring suffixes by increasing length, from the length that sorting
the suffixes has settled up to ``length``. Suffixes whose prefix is still open then are the
repeated ones.

A passage that very many texts share in different surroundings gives one run per text, all
under one hash. Where such runs outgrow a search, their windows are counted by Spark instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored, without
from tidewater.llm.hash_filter import HashFilter
from tidewater.llm.words import BASE, DOWN, UP, VALUES, mix, powers
from tidewater.operators.joins import bounded_broadcast

SHORT = 40
SENTINEL = 0xFF  # never occurs in UTF-8
BUCKET_BYTES = 1 << 20
SEARCH_BYTES = 1 << 17  # of one search, unless one hash has more; its arrays then fit a core's cache
OUTPUTS = ("n_bytes", "n_removed", "n_spans", "kept_sha256")


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sum of a polynomial hash, and the factors that make differences of it
    independent of their place."""
    up, down = (UP, DOWN) if len(data) < len(UP) else (
        powers(BASE, len(data) + 1), powers(pow(BASE, -1, 1 << 64), len(data) + 1))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * up[:len(data)], dtype=np.uint64)]), down


def window_runs(texts: list[bytes], length: int) -> pd.DataFrame:
    """Runs of windows with the same smallest hash: text number, first byte, number of
    windows, that hash, a hash of the bytes the run covers, and whether the run may repeat
    itself."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - length + 1
    if n <= 0:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("i", "start", "n", "least", "content", "own")})
    total, down = _sums(data)
    short = min(SHORT, length)
    strings = least = mix((total[short:] - total[:-short]) * down[:len(data) - short + 1])
    width, wide = 1, length - short + 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wide - width:wide - width + n])
    whole = np.zeros(n, bool)
    for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
        whole[a:max(b - length + 1, a)] = True
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])]))
    stop = np.append(new[1:], n)
    new, stop = new[whole[new]], stop[whole[new]]
    content = mix((total[stop + length - 1] - total[new]) * down[new] + (stop - new).astype(np.uint64))
    # Equal windows d bytes apart in one run have equal short strings d apart at its end.
    own = stop - new > wide
    for d in range(1, min(wide, int((stop - new).max(initial=1)))):
        own |= (strings[stop - 1] == strings[np.maximum(stop - 1 - d, 0)]) & (d < stop - new)
    i = np.searchsorted(ends, new, side="right")
    return pd.DataFrame({"i": i, "start": new - (ends[i] - np.array([len(t) for t in texts])[i]), "n": stop - new,
                         "least": least[new].view(np.int64), "content": content.view(np.int64), "own": own})


def _rotations(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions of a cyclic text in the order of the first ``length`` bytes or more; where in
    that order groups begin that share a shorter prefix; and how long that prefix is."""
    n, key, width = len(text), np.zeros(len(text), np.uint64), 8
    for j in range(width):
        key = key << np.uint64(8) | np.roll(text, -j)
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    first, shared = np.zeros(1, np.int64), 0
    while width < length:
        first, shared = np.flatnonzero(new), width
        rank = np.empty(n, np.uint64)
        rank[order] = np.repeat(first, np.diff(first, append=n))
        # Rotations that are alone in their group have their place already.
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        some = order[tied]
        key = rank[some] << np.uint64(32) | rank[(some + width) % n]
        by = np.argsort(key)
        order[tied], key = some[by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        width *= 2
    return order, first, shared


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of a cyclic text, whether its ``length`` bytes also start elsewhere."""
    n = len(text)
    order, low, shared = _rotations(text, length)
    last = text[order - 1]
    # Where each rotation goes when the byte before it is put in front.
    forward = np.empty(n, np.int64)
    forward[np.argsort(last, kind="stable")] = np.arange(n)
    # Whether neighbours in the order differ within the prefix searched so far. The search
    # goes on from the groups that sorting has told apart.
    apart = np.zeros(n + 1, bool)
    apart[low] = apart[n] = True
    high = np.append(low[1:], n) - 1
    for _ in range(shared, length):
        size = high - low + 1
        owner = np.repeat(np.arange(len(low)), size)
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        to, byte = forward[at], last[at]
        by = np.argsort(to)
        to, group = to[by], owner[by] << 8 | byte[by]
        new = np.concatenate([[True], group[1:] != group[:-1]])
        low, high = to[new], to[np.append(new[1:], True)]
        open_ = ~apart[high + 1]
        low, high = low[open_], high[open_]
        apart[high + 1] = True
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = ~apart[:-1] | ~apart[1:]
    return out


def _search(length: int):
    def search(part: pd.DataFrame) -> pd.DataFrame:
        """Repeated windows of each string of a bucket, as starts and counts."""
        strings = part["bytes"].tolist()
        text = np.frombuffer(b"".join(s + bytes([SENTINEL]) for s in strings), np.uint8)
        first = np.cumsum([0] + [len(s) + 1 for s in strings])
        again = repeated_starts(text, length)
        for a, s, m in zip(first, strings, part["times"]):
            again[a:a + len(s) - length + 1] |= m > 1
            again[a + len(s) - length + 1:a + len(s) + 1] = False
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        i = np.searchsorted(first, starts, side="right") - 1
        return pd.DataFrame({"least": part["least"].to_numpy()[i], "content": part["content"].to_numpy()[i],
                             "skip": starts - first[i], "m": stops - starts})
    return search


def _counted(strings: DataFrame, length: int) -> DataFrame:
    """Repeated windows of strings, as ``_search`` gives them, by counting the windows' hashes."""
    def windows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, some in part.groupby(part["bytes"].str.len().cumsum() // BUCKET_BYTES):
                total, down = _sums(np.frombuffer(b"".join(some["bytes"]), np.uint8))
                size = some["bytes"].str.len().to_numpy()
                n = size - length + 1
                skip = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = skip + np.repeat(np.cumsum(size) - size, n)
                out = some[["least", "content", "times"]].loc[some.index.repeat(n)]
                yield out.assign(skip=skip, window=mix((total[at + length] - total[at]) * down[at]).view(np.int64))

    found = strings.mapInPandas(windows, "least long, content long, times long, skip int, window long")
    again = found.groupBy("least", "window").agg(F.sum("times").alias("k")).where("k > 1").select("least", "window")
    # One passage has few repeated windows, however many texts share it.
    hits = found.join(bounded_broadcast(stored(again, "repeated-windows")), ["least", "window"])
    before = F.row_number().over(Window.partitionBy("least", "content").orderBy("skip"))
    return (hits.select("least", "content", "skip", (F.col("skip") - before).alias("run"))
            .groupBy("least", "content", "run").agg(F.min("skip").alias("skip"), F.count(F.lit(1)).cast("int").alias("m"))
            .select("least", "content", "skip", "m"))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the UTF-8 bytes left), judged on the whole input.

    Matches never cross texts. A null text counts as empty; repeated rows repeat each
    other. Input columns named like the new ones are replaced. The searches of one task take
    about ``bucket_bytes``, and so does the largest single one.
    """
    rows = without(df, OUTPUTS).withColumn("__row", F.xxhash64(key, text))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            waiting, first, size = [], 0, 0
            for j, t in enumerate(part["text"], 1):
                waiting.append(t.encode("utf-8", "surrogatepass"))
                size += len(waiting[-1])
                if size >= 1 << 20 or j == len(part):
                    found = window_runs(waiting, length)
                    found.insert(0, "row", part["row"].to_numpy()[first + found.pop("i").to_numpy()])
                    yield found
                    waiting, first, size = [], j, 0

    source = rows.where(F.octet_length(text) >= length).select(F.col("__row").alias("row"), F.col(text).alias("text"))
    runs = stored(source.mapInPandas(cut, "row long, start int, n int, least long, content long, own boolean"),
                  "window-runs")
    often = runs.groupBy("least").agg(F.count(F.lit(1)).alias("k"), F.max("own").alias("own")).where("k > 1 or own").select("least")
    often = stored(often, "repeated-hashes")
    # Most runs are left out before the join: it sorts only those that pass a filter.
    met = stored(runs.where(HashFilter(often).may_hold("least")).join(often, "least"), "met-runs")
    kinds = stored(met.groupBy("least", "content").agg(F.count(F.lit(1)).alias("times"), F.max("own").alias("own"),
                                                             F.min(F.struct("row", "start", "n")).alias("one")), "run-contents")
    several = (kinds.groupBy("least").agg(F.count(F.lit(1)).alias("k"), F.max("own").alias("own"))
               .where("k > 1 or own").select("least"))
    mixed = stored(kinds.join(several, "least").select("least", "content", "times", "one.*"), "mixed-runs")

    # One copy of each distinct run's bytes, found by its text; then a search per bucket.
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("least", "content", "times", "start", "n")).alias("runs"))
    raw = F.col("text").cast("binary")
    strings = source.join(bounded_broadcast(wanted), "row").select(
        F.explode("runs").alias("r"), raw.alias("raw")).select(
        "r.least", "r.content", "r.times", F.substring("raw", F.col("r.start") + 1, F.col("r.n") + length - 1).alias("bytes"))
    strings = stored(strings.groupBy("least", "content").agg(F.first("times").alias("times"), F.first("bytes").alias("bytes")), "strings")
    sizes = stored(strings.groupBy("least").agg(F.sum(F.octet_length("bytes")).alias("size")), "run-sizes")
    # A few others may pass the filter: counting suits any hash whose strings all come along.
    crowded = HashFilter(sizes.where(F.col("size") > bucket_bytes).select("least")).may_hold("least")
    size = sizes.agg(F.coalesce(F.sum(F.when(F.col("size") <= bucket_bytes, F.col("size"))), F.lit(0))).first()[0]
    tasks, searches = (max(1, -(-size // most)) for most in (bucket_bytes, min(bucket_bytes, SEARCH_BYTES)))
    again = (strings.where(~crowded).withColumn("b", F.pmod(F.xxhash64("least"), F.lit(searches))).repartition(tasks, "b")
             .groupBy("b").applyInPandas(_search(length), "least long, content long, skip int, m int"))
    again = again.union(_counted(strings.where(crowded), length))
    partly = met.join(stored(again, "repeated-parts"), ["least", "content"]).select(
        "row", (F.col("start") + F.col("skip")).alias("a"), (F.col("start") + F.col("skip") + F.col("m") + length - 1).alias("b"))
    alone = kinds.where("times > 1").join(several, "least", "left_anti").select("least", "content")
    fully = met.join(alone, ["least", "content"]).select("row", F.col("start").alias("a"), (F.col("start") + F.col("n") + length - 1).alias("b"))
    # At most one span per byte of the text it belongs to.
    spans = partly.union(fully).groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    spans = spans.select(F.col("row").alias("__row"), F.transform("spans", lambda s: s["a"]).alias("__a"),
                         F.transform("spans", lambda s: s["b"]).alias("__b"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def removed(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without_spans(*row) for row in zip(texts, firsts, lasts)], columns=list(OUTPUTS))
    joined = rows.join(spans, "__row", "left").withColumn("__out", removed(F.col(text), "__a", "__b"))
    return joined.select("*", "__out.*").drop("__row", "__a", "__b", "__out")


def _without_spans(text: str | None, firsts, lasts) -> tuple[int, int, int, str]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    digest, end, n_removed, n_spans = hashlib.sha256(), 0, 0, 0
    # Touching spans are one; end is the end of the removed run so far.
    for a, b in sorted(zip(firsts, lasts)) if firsts is not None else ():
        if a > end or not n_spans:
            digest.update(raw[end:a])
            n_spans += 1
            n_removed += b - a
            end = b
        elif b > end:
            n_removed += b - end
            end = b
    digest.update(raw[end:])
    return len(raw), int(n_removed), n_spans, digest.hexdigest()
