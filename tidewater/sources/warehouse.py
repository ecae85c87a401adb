"""Catalog tables over Parquet folders: typed creation, positional loads with a
quarantine for rows that do not fit, create-as-select replacement, date-partitioned
tables with retention, and as-of reads of append-only tables.

Tables are external (their data lives at a given location), so replacing a table
or dropping an expired partition changes what the catalog serves without deleting
any files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_cols: list[str] | None = None, comment: str | None = None,
                 replace: bool = False) -> None:
    """Create the table with the declared schema unless it already exists; with
    ``replace`` an existing definition is dropped first (its files stay, the table
    being external)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    note = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts}{note} "
              f"LOCATION '{location}'")


def bind_typed(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Bind input columns to the declared schema by position and cast them.

    Returns (typed rows, quarantined rows). A row is quarantined when some value is
    present but does not convert to its declared type; its raw values are kept as
    text so nothing is silently altered or lost.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    raw = df.toDF(*[f.name for f in schema.fields])
    casts = []
    for f in schema.fields:
        c = F.col(f.name)
        same = raw.schema[f.name].dataType == f.dataType
        casts.append(c if same else F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})"))
    typed = raw.select(*[c.alias(f.name) for c, f in zip(casts, schema.fields)],
                       *[F.col(f.name).cast("string").alias(f"__raw_{f.name}") for f in schema.fields])
    bad = F.lit(False)
    for f in schema.fields:
        bad = bad | (F.col(f"__raw_{f.name}").isNotNull() & F.col(f.name).isNull())
    flagged = typed.withColumn("__bad", bad)
    good = flagged.where(~F.col("__bad")).select(*[f.name for f in schema.fields])
    quarantine = flagged.where(F.col("__bad")).select(
        *[F.col(f"__raw_{f.name}").alias(f.name) for f in schema.fields])
    return good, quarantine


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to an existing table by position; existing rows stay."""
    df.write.insertInto(table, overwrite=False)


def replace_table_as(spark: SparkSession, name: str, df: DataFrame, location: str,
                     comment: str | None = None, partition_cols: list[str] | None = None) -> DataFrame:
    """Create-as-select that replaces any earlier table of that name: the new data is
    written to ``location`` (a new folder) and the name is pointed at it."""
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ensure_table(spark, name, StructType([f for f in df.schema.fields]), location, partition_cols, comment)
    if partition_cols:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def expire_partitions(spark: SparkSession, name: str, date_col: str, today: dt.date, days: int) -> list[str]:
    """Drop every date partition aged ``days`` or more relative to ``today`` from the
    catalog (the partition list is one entry per day, so it is small)."""
    dropped = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        day = dt.date.fromisoformat(spec[date_col])
        if (today - day).days >= days:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({date_col} = DATE'{day.isoformat()}')")
            dropped.append(day.isoformat())
    return dropped


def unique_name(prefix: str) -> str:
    """A catalog name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def read_as_of(df: DataFrame, stamp_col: str, as_of) -> DataFrame:
    """Rows of an append-only table that had been written by ``as_of``."""
    return df.where(F.col(stamp_col) <= F.lit(as_of))
