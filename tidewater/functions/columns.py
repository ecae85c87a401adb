"""Column expressions shared by the jobs. All of them compile to JVM expressions
inside whole-stage code generation; none calls back into Python."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8

# Full English month names, January to December.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Months counted as winter (October to March); April to September is summer.
WINTER_MONTHS = [10, 11, 12, 1, 2, 3]
SUMMER_MONTHS = [4, 5, 6, 7, 8, 9]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geo_distance(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two points given in degrees (haversine).

    NULL when any coordinate is NULL.
    """
    la1, la2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = la2 - la1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def season_label(month) -> Column:
    """'Winter' for October to March, 'Summer' for April to September, else 'Unknown'."""
    m = col_of(month)
    return (F.when(m.isin(WINTER_MONTHS), F.lit("Winter"))
            .when(m.isin(SUMMER_MONTHS), F.lit("Summer"))
            .otherwise(F.lit("Unknown")))


def month_name(month) -> Column:
    """Full English month name of a month number 1-12; NULL otherwise."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), col_of(month).cast("int"))


def map_values(c, mapping: dict) -> Column:
    """Look a value up in a literal mapping; unmapped values give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def threshold_flag(c, t) -> Column:
    """1 when the value exceeds ``t``, else 0 (NULL gives 0)."""
    return F.when(col_of(c) > F.lit(t), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when either is NULL or the denominator is 0 (no ANSI error)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def positive_log(c) -> Column:
    """Natural log of positive values; NULL for zero, negative or NULL input."""
    x = col_of(c).cast("double")
    return F.when(x > 0, F.log(x))


def ordinal_code(c, levels: list[str]) -> Column:
    """Zero-based position of the value in ``levels``; -1 when absent or NULL."""
    return (F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(c)),
                       F.lit(0)) - 1).cast("int")


def seeded_hash(seed: int | str, *keys) -> Column:
    """A 32-bit unsigned hash of the text ``seed:key1:key2...`` from its MD5.

    It depends only on the row's key, never on partitioning or task order, so a
    sample or split drawn with it repeats exactly on any cluster.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def log2_floor_bins(x, base: float, n_max: int) -> Column:
    """floor(log2(x / base)) clamped to 0..n_max, computed with exact comparisons.

    Counting the thresholds ``base * 2**k`` that x reaches avoids the rounding of a
    floating-point logarithm at exact powers of two.
    """
    v = col_of(x)
    total = F.lit(0)
    for k in range(1, n_max + 1):
        total = total + F.when(v >= F.lit(base * (2 ** k)), 1).otherwise(0)
    return total.cast("int")


def round_half_away(c, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round`` is HALF_UP on magnitudes)."""
    return F.round(col_of(c), digits)


def clip(c, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_of(c), F.lit(lo)), F.lit(hi))


def logistic(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(z)))


def ln_clipped(p, eps: float = 1e-15) -> Column:
    return F.log(clip(p, eps, 1 - eps))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "math")]


def parse_amount(c, strip: str = "$B") -> Column:
    """Remove the literal characters in ``strip`` and read the rest as an integer
    (NULL when it is not one)."""
    return F.translate(col_of(c), strip, "").try_cast("bigint")


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """A date parsed with a Spark datetime pattern; NULL when it does not parse."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("date")


def date_from_parts(y, m, d) -> Column:
    """A date from year, month and day given as numbers or numeric text; NULL for
    parts that form no date."""
    parts = [col_of(x).try_cast("int") for x in (y, m, d)]
    return F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], F.lit(0), F.lit(0), F.lit(0)).cast("date")


def date_age(c, today) -> Column:
    """Whole days from the date to ``today`` (a parameter, so results repeat)."""
    return F.datediff(F.lit(today), col_of(c))


def abs_deviation(c, centre: float) -> Column:
    """Absolute distance from a constant."""
    return F.abs(col_of(c) - F.lit(centre))


def with_log_features(df, cols: list[str], prefix: str = "log_"):
    """Adds ``log_<col>`` natural-log columns (NULL for values that are not positive)."""
    return df.withColumns({f"{prefix}{c}": positive_log(c) for c in cols})
