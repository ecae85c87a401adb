"""From raw documents to the shards of a training corpus.

Toxic documents go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, sources are mixed to their target weights, and what the mix takes
is dealt into shards. Each stage reads what the one before it wrote.

    STAGES      name and function (spark, docs, folder) -> DataFrame of each stage
    run         all stages over the documents of a folder
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import BATCH_SETTING, BATCH_SIZE, stored, table
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.mixing import mix_to_weights
from tidewater.llm.near_dups import drop_near_duplicates
from tidewater.llm.sharding import shard_by_size
from tidewater.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 40


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document whole in one column, beside those an operator reads, so that columns
    an operator adds never clash with the documents' own."""
    return docs.select(F.struct("*").alias("__doc"), *columns)


def _in_small_batches(spark: SparkSession) -> None:
    """Let the session send texts to Python in small batches, also while a caller writes a stage."""
    spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones scores below one half."""
    _in_small_batches(spark)
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return score_toxicity(_packed(docs, "text"), model).where("score < 0.5").select("__doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose distinct five-word runs overlap by 80 percent."""
    return drop_near_duplicates(docs, n_words=5, percent=80)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item, edited items included."""
    _in_small_batches(spark)
    found = find_leaks(_packed(docs, "text"), table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select("__doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_to_weights(_packed(docs, "doc_id", "text", "source")).where("copies > 0")
    return mixed.select("__doc", F.explode(F.sequence(F.lit(1), "copies"))).select("__doc.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return shard_by_size(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaked),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
