"""Find licenses in texts by ordered signature rules.

Hundreds of patterns (``license_rules``) are tried only on texts that hold their keywords.
Where matches overlap, one whose words all lie inside another's goes, unless its rule comes
first. Everything is a Spark expression on one row: nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import ascii_lower, without
from tidewater.llm.license_rules import CONFIDENCE, PHRASE, rules

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, in lower case
GROUPS = "array<struct<stem: string, rules: array<struct<kind: int, label: string, keyword: string, pattern: string>>>>"
FIRST, LAST = "\u0001", "\u0002"
OUTPUTS = ("n_words", "licenses")


def _places(words: Column, rule: Column) -> Column:
    """Where a rule matches: {start, back, kind, label}, with back = -(last word's number)."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{FIRST}$0{LAST}")), " ", -1)

    def at(mark) -> Column:
        return F.filter(F.transform(marked, lambda w, i: F.when(mark(w), i - 1)), lambda i: i.isNotNull())
    return F.zip_with(at(lambda w: w.startswith(FIRST)), at(lambda w: w.endswith(LAST)), lambda a, z: F.struct(
        a.alias("start"), (-z).alias("back"), rule["kind"].alias("kind"), rule["label"].alias("label")))


def _outermost(found: Column) -> Column:
    """Drop each match inside another of the same kind or an earlier one; phrases stay.

    Matches are sorted by start, the longest first, so a match lies inside an earlier one if
    any of those ends as far on. The farthest end so far, per kind, takes a number of steps
    that is the logarithm of the number of matches.
    """
    kinds = F.sequence(F.lit(0), F.lit(len(CONFIDENCE) - 1))
    ends = F.transform(found, lambda m: F.transform(kinds, lambda k: F.when(m["kind"] <= k, -m["back"]).otherwise(F.lit(-1))))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(found) + 1)).cast("int"))
    farthest = F.aggregate(steps, ends, lambda so_far, step: F.transform(so_far, lambda here, i: F.transform(
        here, lambda end, k: F.greatest(end, F.get(F.get(so_far, i - F.pow(F.lit(2), step).cast("int")), k)))))
    before = F.concat(F.array(F.transform(kinds, lambda k: F.lit(-1))), farthest)
    known = F.zip_with(found, before, lambda m, ends: F.struct(m.alias("match"), ends.alias("before")))
    outer = F.filter(known, lambda x: (x["match"]["kind"] == PHRASE) | (F.get(x["before"], x["match"]["kind"]) < -x["match"]["back"]))
    return F.transform(outer, lambda x: x["match"])


def find_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``n_words`` and ``licenses``: an array of {start, end, kind, label},
    the numbers of a match's first and last word, from 0, with the rule's kind and label.

    Words are runs of letters, digits and everything beyond ASCII; A-Z count as a-z. A null
    or empty text has no words and no licenses. Repeated rows are all kept. Input columns
    named like the two new ones are replaced.
    """
    groups: dict[str, list] = {}
    for rule in rules():
        pattern = f"(?<= )(?:{rule['pattern']})(?= )"
        groups.setdefault(rule["stem"], []).append(rule | {"pattern": pattern})
    grouped = F.from_json(F.lit(json.dumps([{"stem": stem, "rules": members} for stem, members in groups.items()])), GROUPS)
    words = F.regexp_replace(F.concat(F.lit(" "), ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" ")), BETWEEN, " ")
    fitting = F.flatten(F.transform(
        F.filter(grouped, lambda g: F.contains("__words", g["stem"])),
        lambda g: F.filter(g["rules"], lambda r: F.contains("__words", r["keyword"]) & F.rlike("__words", r["pattern"]))))
    found = F.array_sort(F.flatten(F.transform("__fitting", lambda r: _places(F.col("__words"), r))))
    rows = without(df, OUTPUTS).withColumn("__words", words).withColumn("__fitting", fitting).withColumn("__found", found)
    return (rows.withColumn("n_words", (F.length("__words") - F.length(F.replace("__words", F.lit(" "), F.lit(""))) - 1).cast("long"))
            .withColumn("licenses", F.transform(_outermost(F.col("__found")), lambda m: F.struct(
                m["start"].alias("start"), (-m["back"]).alias("end"), m["kind"].alias("kind"), m["label"].alias("label"))))
            .drop("__words", "__fitting", "__found"))


def confidence(licenses: Column) -> Column:
    """How sure the surest match is that the text is under a license; 0 without one."""
    sure = F.array(*[F.lit(CONFIDENCE[k]) for k in sorted(CONFIDENCE)])
    return F.coalesce(F.array_max(F.transform(licenses, lambda m: F.get(sure, m["kind"]))), F.lit(0.0))
