"""Reusable end-to-end jobs whose inputs the bundled tables do not carry: a log of
requests counted per protocol, and per-group maxima over a seeded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_amount
from tidewater.operators.sampling import sample_n
from tidewater.sources.files import write_csv
from tidewater.sources.tables import read_text


def protocol_counts(spark: SparkSession, path: str, field: int, out_path: str, sep: str = " ",
                    partitions: int | None = None) -> DataFrame:
    """Requests per protocol in plain or gzip log files (the protocol is the
    ``field``-th separated field of a line), exported as CSV. A gzip file arrives as
    one partition, so lines are spread before the count when ``partitions`` is set."""
    lines = read_text(spark, path, partitions)
    proto = F.element_at(F.split(F.col("value"), sep), field + 1)
    counts = lines.select(proto.alias("protocol")).where(F.col("protocol").isNotNull()) \
                  .groupBy("protocol").agg(F.count(F.lit(1)).alias("n"))
    write_csv(counts, out_path)
    return counts


def sampled_group_max(df: DataFrame, group: str, n: int, key_cols: list[str], seed: int,
                      maxima: dict[str, str], amount_cols: list[str] = ()) -> DataFrame:
    """Per group of an exact seeded sample of n rows: the maximum of each column in
    ``maxima`` (output name -> column); ``amount_cols`` are parsed from text such as
    ``$12B`` first."""
    s = sample_n(df, n, key_cols, seed)
    s = s.withColumns({c: parse_amount(c) for c in amount_cols})
    return s.groupBy(group).agg(*[F.max(c).alias(name) for name, c in maxima.items()])
