"""File loads and exports: typed multi-file CSV loads, appends, shard files chosen
by name before the scan, and CSV or text exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.sources.tables import NO_TEXT
from tidewater.sources.warehouse import append_rows, bind_typed, ensure_table


def load_csv_typed(spark: SparkSession, paths: list[str], schema: StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Several CSV files with a header each, bound to ``schema`` by position.

    Values are read as text and cast, so rows that do not fit come back separately
    (quarantine) instead of turning into silent NULLs."""
    text = StructType.fromJson({"type": "struct", "fields": [
        {"name": f"_c{i}", "type": "string", "nullable": True, "metadata": {}} for i in range(len(schema.fields))]})
    raw = spark.read.option("header", True).option("sep", sep).schema(text).csv(paths)
    return bind_typed(raw, schema)


#: Types that a stored column may be widened to: old files are still read correctly then.
WIDENS = {("tinyint", "smallint"), ("tinyint", "int"), ("smallint", "int"), ("int", "bigint"), ("int", "double"), ("float", "double")}


def append_csv(spark: SparkSession, table: str, path: str | list[str]) -> DataFrame:
    """Append CSV files whose columns may differ from the table's; returns the rows that
    don't fit, as text.

    Columns are matched by name, whatever their order. A column that the files lack is NULL
    in their rows; one that only they have joins the table with the type found in them and
    is NULL in the old rows. A number type becomes wider where the files need it and the
    table's files can still be read. The table must be external: its definition is
    replaced, its files stay as they are.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    found = {f.name.lower(): f for f in reader.option("inferSchema", True).csv(path).schema.fields}
    text = reader.option("inferSchema", False).option("nullValue", NO_TEXT).csv(path)
    old = spark.table(table).schema
    fields = []
    for f in old.fields:
        new = found.pop(f.name.lower(), f)
        wider = (f.dataType.simpleString(), new.dataType.simpleString()) in WIDENS
        fields.append(StructField(f.name, new.dataType if wider else f.dataType))
    schema = StructType([*fields, *(StructField(f.name, f.dataType) for f in found.values())])
    if schema != StructType([StructField(f.name, f.dataType) for f in old.fields]):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        if about.get("Type") != "EXTERNAL":
            raise ValueError(f"{table} must be an external table to change its columns")
        ensure_table(spark, table, schema, about["Location"], replace=True)

    given = {c.lower(): c for c in text.columns}
    raw = text.select(*[(F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None).cast("string")).alias(f.name)
                        for f in schema.fields])
    good, bad = bind_typed(raw, schema)
    append_rows(good, table)
    return bad


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob (a listing on the driver, one entry per file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p) or []
    return sorted(str(s.getPath().toString()) for s in found)


def scan_shard_files(spark: SparkSession, prefix: str, lo: str | None = None, hi: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Read the shards ``<prefix><suffix>.<fmt>`` whose suffix lies in [lo, hi] as text
    (inclusive, compared as strings), with a ``_table_suffix`` column. Shards are
    chosen by name before the scan, so unwanted ones are never opened."""
    names = list_files(spark, f"{prefix}*.{fmt}")
    pat = re.compile(re.escape(prefix.rsplit("/", 1)[-1]) + r"(.*)\." + re.escape(fmt) + "$")
    chosen = []
    for n in names:
        m = pat.search(n.rsplit("/", 1)[-1])
        if m and (lo is None or m.group(1) >= lo) and (hi is None or m.group(1) <= hi):
            chosen.append(n)
    if not chosen:
        raise FileNotFoundError(f"no shard of {prefix} in [{lo}, {hi}]")
    df = spark.read.format(fmt).load(chosen)
    base = re.escape(prefix.rsplit("/", 1)[-1])
    suffix = F.regexp_extract(F.col("_metadata.file_path"), base + r"([^/]*?)\." + re.escape(fmt) + r"(/|$)", 1)
    return df.withColumn("_table_suffix", suffix)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV files with a header row (no index column); texts keep their white space."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Sharded text files, one line per row, columns joined by ``sep``."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")).write.text(path)


def scan_partition(spark: SparkSession, table: str, date_col: str, day) -> DataFrame:
    """One day of a date-partitioned table; partition pruning reads only that folder,
    and an absent day gives zero rows."""
    return spark.table(table).where(F.col(date_col) == F.lit(day))
