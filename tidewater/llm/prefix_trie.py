"""A trie of conversations: which openings they share, and what sharing them would save.

A node stands for one sequence of first turns. Nodes are cut into bands of fixed height.
Within a band each shared node adds its own figures to the at most ``height`` ancestors
there; the total of a band's root then counts as that node's own figure in the band above.
So neither the rounds nor the rows they make grow with a deep trie beyond its square root.
Nodes of a single conversation need no rounds: below them nothing is shared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored
from tidewater.operators.joins import bounded_broadcast

CHUNK = 1024       # turn numbers that are ordered in one task
LEAST_HEIGHT = 16  # of a band


def _numbered(said: DataFrame) -> DataFrame:
    """Each turn with its place in its conversation, from 1. A long conversation is cut
    into chunks by turn number, so that no task orders it alone."""
    said = said.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-1 << 62)))
    sizes = said.groupBy("id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = sizes.withColumn("earlier", F.sum("n").over(earlier)).where("earlier is not null").drop("n")
    place = F.row_number().over(Window.partitionBy("id", "chunk").orderBy("turn", "a", "b"))
    return said.withColumn("place", place).join(later, ["id", "chunk"], "left").select(
        "id", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "a", "b", "words")


def _paths(turns: DataFrame, height: int) -> DataFrame:
    """Per conversation and band: the nodes it passes, the band's root first, and the words
    of their last turns. A node is named by two hashes of all turns up to it."""
    bands = stored(turns.withColumn("band", F.floor((F.col("place") - 1) / height).cast("int")).groupBy("id", "band").agg(
        F.array_sort(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns")), "trie-bands")

    def whole(name: str) -> Column:
        return F.xxhash64(F.transform("turns", lambda t: t[name]), "band")
    above = Window.partitionBy("id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    roots = (bands.select("id", "band", whole("a").alias("a"), whole("b").alias("b"))
             .select("id", "band", F.bit_xor("a").over(above).alias("root_a"), F.bit_xor("b").over(above).alias("root_b")).where("band > 0"))
    rooted = bands.join(roots, ["id", "band"], "left").na.fill(0, ["root_a", "root_b"])

    def name(which: str, i: Column) -> Column:
        root, hashes = F.col(f"root_{which}"), F.transform("turns", lambda t: t[which])
        return F.when(i == height, root.bitwiseXOR(whole(which))).otherwise(F.xxhash64(root, F.slice(hashes, 1, i))).alias(which)
    below = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(name("a", i), name("b", i)))
    root = F.array(F.struct(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return rooted.select("id", "band", F.concat(root, below).alias("nodes"), F.transform("turns", lambda t: t["words"]).alias("words"))


def _rolled_up(own: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` summed over the subtree of each shared node."""
    band = F.floor((F.col("depth") - 1) / height).cast("int")
    own = own.withColumn("band", band)
    deepest = own.agg(F.max("band")).first()[0]
    carried, done = own.select("node", "n_leaves", "saved_tokens").limit(0), []
    for number in range(-1 if deepest is None else deepest, -1, -1):
        part = own.where(F.col("band") == number).select("node", "conv_id", "band", "depth", "n_leaves", "saved_tokens")
        part = part.join(carried.toDF("node", "more_leaves", "more_saved"), "node", "left").na.fill(0, ["more_leaves", "more_saved"])
        ancestors = F.slice("nodes", 1, F.col("depth") - number * height + 1)
        sums = stored(part.join(paths.select(F.col("id").alias("conv_id"), "band", "nodes"), ["conv_id", "band"])
                      .select(F.posexplode(ancestors).alias("at", "node"), (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"),
                              (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"))
                      .groupBy("node", (F.col("at") == 0).alias("root")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")),
                      "trie-totals")
        carried = sums.where("root").drop("root")
        done.append(sums.where("not root").drop("root"))
    top = own.where("depth = 0").select("node", "n_leaves", "saved_tokens").union(carried)
    out = top.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    for part in done:
        out = out.union(part)
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends (``conv_id``, ``node``).

    A node has ``node`` (its name), ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its
    subtree) and ``saved_tokens`` (the words of its subtree's turns that are repeated).
    The root has depth 0, no turn and no parent.

    ``conversations`` may list ids of conversations that have no turns; they end at the
    root. Turns are ordered by number, nulls first; those of one number in an order that
    only their role and text decide, repeated rows included. A null role or text counts as
    empty. Rows without a conversation id take no part. Other columns are ignored. Without
    any conversation there are no nodes.
    """
    words, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    said = stored(turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"), F.xxhash64(who, words).alias("a"),
        F.xxhash64(F.lit(1), words, who).alias("b"), F.regexp_count(words, F.lit(WORD)).cast("long").alias("words")), "trie-turns")
    longest = said.groupBy("id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    height = max(LEAST_HEIGHT, math.isqrt(longest))
    paths = stored(_paths(_numbered(said), height), "trie-paths")

    last, root = F.element_at("nodes", -1), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = paths.groupBy(F.col("id").alias("conv_id")).agg(F.max_by(last["a"], "band").alias("a"), F.max_by(last["b"], "band").alias("b"))
    ends = ends.select("conv_id", F.struct("a", "b").alias("node"))
    if conversations is not None:
        ids = conversations.select(F.col(conv).cast("long").alias("conv_id")).where("conv_id is not null")
        ends = ids.union(ends.select("conv_id")).distinct().join(ends, "conv_id", "left").withColumn("node", F.coalesce("node", root))
    ends = stored(ends, "trie-ends")

    passed = paths.select("id", "band", "nodes", F.posexplode("words").alias("at", "words")).select(
        "id", F.get("nodes", F.col("at") + 1).alias("node"), F.get("nodes", F.col("at")).alias("parent"),
        (F.col("band") * height + F.col("at") + 1).cast("long").alias("depth"), "words")
    nodes = passed.groupBy("node.a", "node.b").agg(
        F.min("id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
        F.min("parent.a").alias("parent_a"), F.min("parent.b").alias("parent_b"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).alias("parent"))
    nodes = stored(nodes.select(F.struct("a", "b").alias("node"), "conv_id", "depth", "n_convs", "words",
                                F.struct(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).alias("parent")).union(top), "trie-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children", "n_single"])
    shared = stored(nodes.where("n_convs > 1").select(
        "node", "conv_id", "depth", (F.col("n_single") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-shared")
    totals = _rolled_up(shared, paths, height)
    # A parent that is not shared has the same single member as its child.
    parents = bounded_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv")))
    out = nodes.join(totals, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    return out, ends
