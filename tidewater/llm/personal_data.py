"""Find personal data: plain rules first, boosted trees over wider candidates second.

Emails, IP addresses, card numbers and phone numbers that pass their format rules are
always reported. Generators with high recall also propose long tokens and other long
numbers; gradient-boosted trees over the candidate's format and surroundings score them,
and a threshold calibrated on held-out candidates decides. The trees learn from the candidates
of all texts, with the rules' own finds and values assigned to secret-sounding names as examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored, without
from tidewater.operators.trees import Boosted, Model, fit_boosted

KINDS = ("email", "ip", "card", "phone", "secret", "number")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin where a run of digits begins, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}")
NAMED = re.compile(r"(?i)(?:token|secret|password|passwd|pwd|key)[\"'\x20:=]{1,6}$")
DIGITS = re.compile(r"[^0-9]")
FEATURES = ["length", "digits", "upper", "different", "changes", "signs", "dots", "plus", "at", "hex", "quote_before",
            "assigned", "quote_after", "inside_word"]
TREES = Boosted(n_trees=30, depth=3, least=10, rate=0.3)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @: the run before it, back to the last match, and a domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def candidates(text: str) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, certain) of all spans the generators propose; certain ones passed
    their rule."""
    out = [(a, b, "email", True) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            out.append((*m.span(), "ip", True))
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0]) if len(m[0]) < 40 else ""
        certain = 12 <= len(digits) <= 19 and _luhn(digits)
        if certain or 9 <= len(digits):
            out.append((*m.span(), "card" if certain else "number", certain))
    if "+" in text:
        out += [(*m.span(), "phone", True) for m in PHONE.finditer(text) if 9 <= len(DIGITS.sub("", m[0])) <= 15]
    out += [(*m.span(), "secret", False) for m in TOKEN.finditer(text)]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, at most its first 200 characters, and the signs around it."""
    span, before, after = text[start:min(end, start + 200)], text[max(start - 4, 0):start], text[end:end + 1]
    n, digits = len(span), sum(c.isdigit() for c in span)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [min(end - start, 1000), digits / n, sum(c.isupper() for c in span) / n, len(set(span)) / n, changes / n,
            sum(not c.isalnum() for c in span) / n, span.count("."), span.startswith("+"), "@" in span,
            all(c in "0123456789abcdefABCDEF" for c in span), before[-1:] in ("'", '"'), "=" in before or ":" in before,
            after in ("'", '"'), before[-1:].isalnum() or after.isalnum()]


def fit_candidates(df: DataFrame, text: str = "text", precision: float = 0.95) -> tuple[Model | None, float]:
    """Trees and the lowest threshold that keeps ``precision`` on held-out candidates.

    All candidates of all texts count: two thirds for the trees, one third for the threshold.
    Without examples the threshold is above 1, so nothing is added to the rules' finds.
    """
    def examples(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(*features(t, a, b), float(sure or bool(NAMED.search(t[max(a - 20, 0):a]))), h ^ a)
                    for t, h in zip(part["text"], part["h"]) for a, b, _, sure in candidates(t)]
            yield pd.DataFrame(rows, columns=[*FEATURES, "y", "key"])

    texts = df.select(F.col(text).alias("text")).where("text is not null").withColumn("h", F.xxhash64("text"))
    found = stored(texts.mapInPandas(examples, ", ".join(f"{f} float" for f in FEATURES) + ", y float, key long"), "candidates")
    if found.agg(F.count_distinct("y")).first()[0] < 2:
        return None, 2.0
    model, counts = fit_boosted(found.withColumn("fold", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(3))), FEATURES, TREES, "y", "fold", "key")
    from_here = counts[:, ::-1].cumsum(1)[:, ::-1]
    good = np.flatnonzero((counts.sum(0) > 0) & (from_here[1] >= precision * from_here.sum(0)))
    return model, max(float(good[0]) / counts.shape[1], 0.5) if len(good) else 2.0


def find_personal_data(df: DataFrame, text: str = "text", model: tuple[Model | None, float] | None = None) -> DataFrame:
    """Every row with ``spans``: an array of {kind, start, end, certain} over its whole
    text, in code points, end exclusive, by start and then kind.

    Certain spans passed a rule and are always there; the others were chosen by ``model``
    (fitted on the table itself by default). Null and empty texts have none. An input
    column named spans is replaced.
    """
    df = without(df, ["spans"])
    held = df.sparkSession.sparkContext.broadcast(model or fit_candidates(df, text))

    @F.pandas_udf("kind array<string>, start array<int>, end array<int>, certain array<boolean>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees, threshold = held.value
        for texts in parts:
            found = [candidates(t) if t else [] for t in texts]
            open_ = [(i, s) for i, spans in enumerate(found) for s in spans if not s[3]]
            if open_ and trees:
                score = trees.probability(np.array([features(texts.iloc[i], s[0], s[1]) for i, s in open_], np.float32))
                taken = {(i, s) for (i, s), p in zip(open_, score) if p >= threshold}
            else:
                taken = set()
            kept = [[s for s in spans if s[3] or (i, s) in taken] for i, spans in enumerate(found)]
            yield pd.DataFrame({name: [[s[c] for s in spans] for spans in kept]
                                for name, c in (("kind", 2), ("start", 0), ("end", 1), ("certain", 3))})
    found = df.withColumn("__found", find(F.col(text)))
    return found.withColumn("spans", F.arrays_zip(*[F.col(f"__found.{c}").alias(c) for c in
                                                    ("kind", "start", "end", "certain")])).drop("__found")
