"""Nested data: struct access, struct building and lateral unnesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_struct(**fields) -> Column:
    """A struct column from named expressions (values may be arrays)."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])


def expand_struct(df: DataFrame, path: str, prefix: str = "") -> DataFrame:
    """Replace a struct column by its fields (``struct.*``), optionally prefixed."""
    fields = df.select(f"{path}.*").columns
    rest = [c for c in df.columns if c != path.split(".")[0]]
    return df.select(*rest, *[F.col(f"{path}.{f}").alias(f"{prefix}{f}") for f in fields])


def unnest(df: DataFrame, col: str, alias: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per array element (a lateral UNNEST); empty or NULL arrays drop the
    parent row unless ``keep_empty``."""
    fn = F.explode_outer if keep_empty else F.explode
    return df.select("*", fn(col).alias(alias or f"{col}_item"))


def unnest_path(df: DataFrame, path: list[str], names: list[str] | None = None) -> DataFrame:
    """Chained unnesting through several array levels: ``path`` lists the array
    column, then the array field inside each element, and so on."""
    names = names or [f"__u{i}" for i in range(len(path))]
    out = df.select("*", F.explode(path[0]).alias(names[0]))
    for i in range(1, len(path)):
        out = out.select("*", F.explode(F.col(f"{names[i - 1]}.{path[i]}")).alias(names[i]))
    return out


def array_at(c, offset: int) -> Column:
    """Zero-based element access; NULL past the end."""
    return F.get(F.col(c) if isinstance(c, str) else c, offset)
