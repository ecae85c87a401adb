"""Readers for the raw tables and files a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.operators.joins import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; columns and filters prune at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def content_key(df: DataFrame) -> str:
    """A short name for a table's content: its rows in any order, each as often as it occurs."""
    n, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64(*df.columns) % (1 << 40)), F.lit(0))).first()
    return f"{n}-{total % (1 << 64):016x}"


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """CSV files with a header row; a declared schema binds columns by position.

    Without a schema the types are inferred, which costs an extra pass: declare one in
    production jobs.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


CORRUPT = "_corrupt_record"
#: With any other NULL mark than the empty text, Spark reads "" as a text and nothing as NULL.
NO_TEXT = "\u0000"


def read_csv_lenient(spark: SparkSession, path: str | list[str], schema: StructType) -> tuple[DataFrame, DataFrame]:
    """CSV records with missing or surplus fields: (rows, skipped records as text).

    Short records are filled up with NULLs; those with more fields than the schema are
    skipped. Separators and line breaks inside quotes end neither a field nor a record, and
    a quote inside quotes is doubled. Spark keeps the text of every record that does not fit
    the schema; its fields are counted after taking out the quoted ones.
    """
    full = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    records = materialize(spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", NO_TEXT)
                          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).schema(full).csv(path))
    bare = F.regexp_replace(CORRUPT, r'(^|,)"(?:[^"]|"")*+"', "$1")
    surplus = F.coalesce(F.regexp_count(bare, F.lit(",")) >= len(schema.fields), F.lit(False))
    return records.where(~surplus).drop(CORRUPT), records.where(surplus).select(F.col(CORRUPT).alias("record"))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON lines, or whole documents with ``multiline``; a schema skips inference."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str | list[str], min_partitions: int | None = None) -> DataFrame:
    """Lines of plain or gzip text files as a ``value`` column.

    A gzip file is not splittable and arrives as one partition; ``min_partitions``
    spreads the lines before any heavy work.
    """
    df = spark.read.text(path)
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def scan_shards(df: DataFrame, suffix_col: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Keep the shards whose name suffix lies in ``[lo, hi]``, compared as strings.

    Suffixes such as ``20170631`` need not be dates, so the comparison is textual. On a
    table partitioned by the suffix the filter prunes whole folders at planning time.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(suffix_col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(suffix_col) <= F.lit(hi))
    return df.where(cond)
