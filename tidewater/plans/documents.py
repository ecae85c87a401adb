"""Document text jobs: lines holding help markers scaled by a side table of weights,
and a whole-corpus word count. Both read every document in full and write their
results as sharded text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import contains_any, split_lines, tokens
from tidewater.operators.joins import attach_group_stats
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

# Help markers searched for in each line.
MARKERS = ["FIXME", "TODO"]
# Default side table of marker weights.
DEFAULT_WEIGHTS = [("FIXME", 10.0), ("TODO", 5.0)]


def marker_lines(docs: DataFrame, markers: list[str] = MARKERS) -> DataFrame:
    """One row per text line holding a marker (each line counted once).

    A line can hold a marker only if its document does, so documents are first
    filtered with a plain substring test and only those are split into lines."""
    candidates = docs.where(contains_any(F.col("text"), markers))
    lines = candidates.select(F.explode(split_lines("text")).alias("line"))
    return lines.where(contains_any(F.col("line"), markers))


def marker_line_score(spark: SparkSession, sf_dir: str, weights: DataFrame | None = None,
                      markers: list[str] = MARKERS, out_path: str | None = None) -> DataFrame:
    """Lines holding a marker, and that count times the mean side-table weight (the
    count itself when the table is empty). Written as sharded text files too."""
    if weights is None:
        weights = spark.createDataFrame(DEFAULT_WEIGHTS, "name string, weight double")
    n = marker_lines(read_table(spark, sf_dir, "documents").select("text"), markers) \
        .agg(F.count(F.lit(1)).alias("n_lines"))
    w = weights.agg(F.avg("weight").alias("__w"))
    out = attach_group_stats(n, w, []).select(
        "n_lines", (F.col("n_lines") * F.coalesce(F.col("__w"), F.lit(1.0))).alias("score"))
    out.select(F.concat_ws(",", "n_lines", "score").alias("value")).write.text(
        out_path or fresh_dir(spark, "marker_line_score"))
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every token over all documents; frequent tokens are combined
    inside each task before the shuffle."""
    return docs.select(F.explode(tokens("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Token frequencies of all documents, also written as tab-separated text files."""
    path = out_path or fresh_dir(spark, "word_count")
    counts = word_counts(read_table(spark, sf_dir, "documents").select("text"))
    counts.select(F.concat_ws("\t", "word", "n").alias("value")).write.text(path)
    return spark.read.text(path).select(F.split("value", "\t", 2).alias("p")).select(
        F.col("p")[0].alias("word"), F.col("p")[1].cast("bigint").alias("n"))
