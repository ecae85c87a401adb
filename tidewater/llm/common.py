"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

# One word: a run of anything but blanks and the ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"
# Rows go to Python in batches of at most this size: by Spark's own bound a few tasks' batches
# of long texts, with what is made of them, take gigabytes of an executor.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back: lineage ends
    there, and a lost executor costs only the tasks it was running."""
    path, settings = fresh_dir(df.sparkSession, name), df.sparkSession.conf
    before = settings.get(BATCH_SETTING)
    settings.set(BATCH_SETTING, BATCH_SIZE)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        settings.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop input columns whose names an operator is about to write (any letter case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
