"""Feature preparation: indicator columns, ordinal codes, scaling and principal
component scores.

Fitted state (levels, means, ranges) is learnt on the training rows with one
aggregate and applied to any table as column expressions, so a test table is
encoded exactly like its training table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.operators import linear
from tidewater.operators.joins import attach_group_stats


def levels_of(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of a categorical column (a bounded list)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


@dataclass
class Dummies:
    """Indicator columns ``<col>_<level>`` learnt from one table; levels in sorted
    order, optionally without the first; unseen and NULL values give all zeros."""

    levels: dict[str, list]
    drop_first: bool = False

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str] | None = None, drop_first: bool = False) -> "Dummies":
        cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        return cls({c: levels_of(df, c) for c in cols}, drop_first)

    def transform(self, df: DataFrame, keep_source: bool = False) -> DataFrame:
        out = df
        for c, lv in self.levels.items():
            use = lv[1:] if self.drop_first else lv
            out = out.withColumns({f"{c}_{v}": (F.col(c) == F.lit(v)).cast("int") for v in use})
            out = out.withColumns({f"{c}_{v}": F.coalesce(F.col(f"{c}_{v}"), F.lit(0)) for v in use})
            if not keep_source:
                out = out.drop(c)
        return out


def dummies(df: DataFrame, cols: list[str] | None = None, drop_first: bool = False) -> DataFrame:
    """Indicator columns for the levels present in ``df`` (all string columns by default)."""
    return Dummies.fit(df, cols, drop_first).transform(df)


def one_hot(train: DataFrame, test: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Levels learnt on train with the first dropped, the same columns made on test."""
    enc = Dummies.fit(train, cols, drop_first=True)
    return enc.transform(train), enc.transform(test)


def standard_scale(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population std, learnt on ``fit_on`` (default ``df``); a constant
    column maps to 0."""
    src = fit_on if fit_on is not None else df
    stats = src.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])
    out = attach_group_stats(df, stats, [])
    out = out.withColumns({c: F.when(F.col(f"__s_{c}") > 0, (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
                           .otherwise(F.lit(0.0)) for c in cols})
    return out.drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def minmax_scale(train: DataFrame, test: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(x - min) / (max - min) with the range learnt on train; test values are not
    clipped; a constant column maps to 0."""
    rng = train.agg(*[F.min(c).cast("double").alias(f"__lo_{c}") for c in cols],
                    *[F.max(c).cast("double").alias(f"__hi_{c}") for c in cols])

    def apply(df):
        out = attach_group_stats(df, rng, [])
        out = out.withColumns({c: F.when(F.col(f"__hi_{c}") == F.col(f"__lo_{c}"), F.lit(0.0))
                               .otherwise((F.col(c) - F.col(f"__lo_{c}")) / (F.col(f"__hi_{c}") - F.col(f"__lo_{c}")))
                               for c in cols})
        return out.drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])

    return apply(train), apply(test)


def pca_scores(df: DataFrame, cols: list[str], keep: list[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Scores on every principal component of the centred, unscaled columns, and the
    explained-variance ratios. The components come from one Gram aggregate; the
    scores are column arithmetic."""
    rows = df.na.drop(subset=cols)
    g = linear.gram(rows.withColumn("__y", F.lit(0.0)), "__y", cols, const=True)
    ratios, vecs = linear.pca_from_gram(g)
    means = g.xtx[0, 1:] / g.n
    scores = []
    for j in range(vecs.shape[1]):
        e = F.lit(0.0)
        for i, c in enumerate(cols):
            e = e + (F.col(c) - F.lit(float(means[i]))) * F.lit(float(vecs[i, j]))
        scores.append(e.alias(f"pc{j + 1}"))
    return rows.select(*keep, *scores), ratios
