"""The text operators applied to the tables of a folder, with production settings.

Each job reads whole tables and returns one row per record: identifiers, decisions and
digests that let a reader check the result without moving the texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chat_format import format_chats, loss_text, read_back
from tidewater.llm.common import table
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.hard_negatives import hard_negatives
from tidewater.llm.license_rules import PHRASE
from tidewater.llm.licenses import confidence, find_licenses
from tidewater.llm.line_templates import drop_template_lines
from tidewater.llm.mixing import mix_to_weights
from tidewater.llm.near_dups import near_duplicates
from tidewater.llm.personal_data import find_personal_data
from tidewater.llm.prefix_trie import prefix_trie
from tidewater.llm.repeats import remove_repeats
from tidewater.llm.sharding import shard_by_size
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.vector_search import top_products

SHARDS = 40
IDS_AT_ONCE = 4096


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of near-equal size."""
    docs = table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    return shard_by_size(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading the formatted strings back gives."""
    chats = format_chats(turns).withColumn("turns", read_back("formatted")).withColumn("learnt", loss_text("pieces"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents to weights 1, 2, 3, repeating."""
    mixed = mix_to_weights(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose distinct word pairs overlap by at least 80 percent."""
    found = near_duplicates(table(spark, folder, "documents"), n_words=2, percent=80)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", "component_id", "kept")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much it was edited."""
    found = find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), F.col("leak.edits").alias("edits"),
        F.col("leak.words").alias("item_words"), F.col("leak.start").alias("start_word"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, by integer inner products."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.where(finite).select("vec_id", "label", whole.alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of rule finds, their digest, and all spans."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents less the lines whose template recurs in ten or more of them."""
    return drop_template_lines(table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    found = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document: how often the fixed phrases stand there, and all labels."""
    found = find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    found = found.withColumn("phrases", F.filter("licenses", lambda m: m["kind"] == PHRASE))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("phrases", lambda m: m["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("licenses").alias("labels"),
        confidence(F.col("licenses")).alias("score"))


def _listed_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there, ascending and joined by commas. The
    ids are joined in pieces first, and the pieces are hashed one after the other."""
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    pieces = pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for part in parts:
            out = []
            for a, b, ids in zip(part["a"], part["b"], part["ids"]):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["a", "b", "ends_sha256"])
    return pieces.mapInPandas(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, with its figures and a digest of those that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(_listed_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
