"""Drop boilerplate lines: templates that recur across documents.

Lines go down a tree of fixed depth: by their number of tokens, then by their first
tokens, where a token with a digit counts as a variable field. In a leaf, lines that agree
with the most common one at half of their further tokens or more share its template; the
fields where they differ are variable too. The first tokens do not count there, as all
lines of the leaf have them. The lines left over are matched again, until none of
them can lead a template that recurs. A template found in enough documents is boilerplate.
Short lines have too few tokens for a template and count only with equal lines. A long
line is a copied passage as soon as two texts share it; one of them keeps it, so that no
passage is lost.
Everything is a Spark expression or join, and only leaves that recur are looked into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored, without
from tidewater.operators.joins import bounded_broadcast

FIELD = "<*>"
LEADERS = 64  # lines of a leaf that are tried at once as templates, after the most common one
OUTPUTS = ("n_lines", "n_dropped")


def _masked(line: Column) -> Column:
    """Each token with a digit becomes a variable field."""
    return F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)


def _blanks(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def _leaf(line: Column, depth: int) -> Column:
    return F.xxhash64(_blanks(line), _masked(F.substring_index(line, " ", depth)))


def _groups(line: Column, depth: int, min_tokens: int, long_tokens: int) -> Column:
    """What a line is counted under: its leaf, or itself if it is short; as a passage, too, if it is long."""
    itself = F.xxhash64(line)
    leaf = F.when(_blanks(line) < min_tokens - 1, itself).otherwise(_leaf(line, depth))
    both = F.array(F.struct(F.lit(False).alias("passage"), leaf.alias("leaf")),
                   F.struct(F.lit(True).alias("passage"), itself.alias("leaf")))
    return F.slice(both, 1, F.when(_blanks(line) >= long_tokens - 1, 2).otherwise(1))


def _templates(forms: DataFrame, min_docs: int, depth: int, likeness: float) -> DataFrame:
    """The template, named by its most common line, of each line (``leaf``, ``line``, ``n``)
    that shares one with lines in ``min_docs`` or more documents."""
    def alike(tokens: Column) -> Column:
        same = F.zip_with("tokens", tokens, lambda a, b: (a == b).cast("int"))
        return F.aggregate(same, F.lit(0), lambda a, b: a + b) >= likeness * F.size("tokens")
    need = F.greatest(F.ceil(likeness * F.size("others")).cast("int"), F.lit(1))
    # A line like the leader agrees with it at one place at least besides any need - 1 places.
    reach = F.aggregate(F.slice("others", need, F.size("others")), F.col("n"), lambda a, b: a + b)
    left = forms.select("leaf", F.xxhash64("line").alias("form"), "n", F.lit(False).alias("tried"),
                        F.transform(F.slice(F.split("line", " ", -1), depth + 1, 1 << 30), lambda t: F.xxhash64(t)).alias("tokens"))
    groups, at_once = [], 1
    while True:
        places = left.select("leaf", "form", "n", "tried", F.posexplode("tokens").alias("place", "token"))
        held = places.groupBy("leaf", "place", "token").agg(F.sum("n").alias("held"))
        able = (places.where(~F.col("tried")).join(held, ["leaf", "place", "token"]).groupBy("leaf", "form", "n")
                .agg(F.sort_array(F.collect_list(F.col("held") - F.col("n")), asc=False).alias("others"))
                .where(reach >= min_docs).select("leaf", "form", "n"))
        rank = F.row_number().over(Window.partitionBy("leaf").orderBy(F.desc("n"), "form"))
        first = able.withColumn("rank", rank).where(F.col("rank") <= at_once).select("leaf", "form", "rank")
        leaders = left.join(first, ["leaf", "form"]).groupBy("leaf").agg(
            F.sort_array(F.collect_list(F.struct("rank", "form", "tokens"))).alias("leaders"))
        matched = stored(left.join(leaders, "leaf").select(
            "leaf", "form", "n", "tokens", (F.col("tried") | F.exists("leaders", lambda x: x["form"] == F.col("form"))).alias("tried"),
            F.transform(F.filter("leaders", lambda x: alike(x["tokens"])), lambda x: x["form"]).alias("like")), "matched-lines")
        if matched.isEmpty():
            break
        recurring = (matched.select("leaf", "n", F.explode("like").alias("leader")).groupBy("leaf", "leader").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= min_docs).groupBy("leaf").agg(F.collect_set("leader").alias("recurring")))
        # A line goes to the most common leader; what that leaves of other groups is matched again.
        placed = matched.join(recurring, "leaf", "left").withColumn(
            "template", F.get(F.filter("like", lambda x: F.array_contains("recurring", x)), F.lit(0)))
        whole = (placed.where("template is not null").groupBy("leaf", "template").agg(F.sum("n").alias("size"))
                 .where(F.col("size") >= min_docs).select("leaf", "template", F.lit(True).alias("whole")))
        placed = stored(placed.join(whole, ["leaf", "template"], "left").select(
            "leaf", "form", "n", "tokens", F.when(F.col("whole"), F.col("template")).alias("template"),
            (F.col("tried") & ~F.coalesce(F.array_contains("recurring", F.col("form")), F.lit(False))).alias("tried")), "placed-lines")
        groups.append(placed.where("template is not null").select("leaf", "form", "template"))
        left, at_once = placed.where("template is null").drop("template"), LEADERS
    return reduce(DataFrame.union, groups, left.select("leaf", "form", F.col("form").alias("template")).limit(0))


def drop_template_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10,
                        min_tokens: int = 4, depth: int = 3, likeness: float = 0.5, long_tokens: int = 50) -> DataFrame:
    """Every row with its text less the lines whose template occurs in ``min_docs`` or more
    different documents, and with ``n_lines`` and ``n_dropped``.

    Lines end at newlines, tokens at single blanks. Lines of fewer than ``min_tokens``
    tokens count only with equal lines; blank lines always stay. Of different texts that
    share a line of ``long_tokens`` or more tokens, at most one keeps it. A null text stays null with no lines, an empty one has one empty
    line. Repeated rows count as one document and are all cleaned. Input columns named
    like the two new ones are replaced.
    """
    rows = without(df, OUTPUTS).withColumn("__row", F.xxhash64(key, text))
    lines = F.split(F.col(text), "\n", -1)
    words = F.filter(lines, lambda x: F.trim(x) != "")
    groups = F.flatten(F.transform(words, lambda x: _groups(x, depth, min_tokens, long_tokens)))
    counted = rows.select(F.xxhash64(text).alias("words"), F.explode(F.array_distinct(groups)).alias("group")).select("words", "group.*")
    common = stored(counted.groupBy("passage", "leaf").agg(F.count(F.lit(1)).alias("docs"), F.min("words").alias("keeper"),
                                                           F.max("words").alias("other"))
                    .where(F.when(F.col("passage"), F.col("keeper") != F.col("other")).otherwise(F.col("docs") >= min_docs))
                    .select("passage", "leaf", "keeper"), "common-leaves")

    each = (rows.select("__row", F.xxhash64(text).alias("words"), F.posexplode(lines).alias("at", "line")).where(F.trim("line") != "")
            .select("*", F.explode(_groups(F.col("line"), depth, min_tokens, long_tokens)).alias("group")))
    met = stored(each.select("__row", "words", "at", "line", "group.*").join(bounded_broadcast(common), ["passage", "leaf"])
                 .where(~F.col("passage") | (F.col("words") != F.col("keeper")))
                 .select("__row", "at", "passage", "leaf", F.when(~F.col("passage"), _masked(F.col("line"))).alias("line")), "template-lines")
    found = met.where(~F.col("passage")).drop("passage")
    found = found.withColumn("form", F.xxhash64("line"))
    forms = stored(found.select("__row", "leaf", "line").distinct().groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n")), "line-forms")
    grouped = bounded_broadcast(_templates(forms, min_docs, depth, likeness))
    placed = stored(found.join(grouped, ["leaf", "form"], "left").select(
        "__row", "at", F.xxhash64("leaf", F.coalesce("template", "form")).alias("template")), "line-templates")
    recurring = (placed.select("template", "__row").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("docs"))
                 .where(F.col("docs") >= min_docs).select("template"))
    # The list is as long as the document has lines, never longer.
    boilerplate = placed.join(recurring, "template").select("__row", "at").union(met.where("passage").select("__row", "at"))
    dropped = boilerplate.groupBy("__row").agg(F.collect_set("at").alias("__dropped"))

    kept = F.filter(lines, lambda x, i: ~F.array_contains("__dropped", i))
    cleaned = rows.join(dropped, "__row", "left")
    return (cleaned.withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)))
            .withColumn("n_dropped", F.coalesce(F.array_size("__dropped"), F.lit(0)))
            .withColumn(text, F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .drop("__row", "__dropped"))
