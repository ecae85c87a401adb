"""License rules: fixed phrases against a word-by-word search, overlaps against all pairs."""

import random
import re

from texts import documents, frame

from tidewater.llm.license_rules import MENTION, NOTICE, PHRASE, PHRASES, rules
from tidewater.llm.licenses import find_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [[(m.label, m.kind, m.start, m.end) for m in r.licenses] for r in find_licenses(df).orderBy("i").collect()]


def test_rules_hold_their_keywords():
    assert len(rules()) > 400
    assert all(re.compile(r["pattern"]) and r["label"] == r["label"].strip("-") for r in rules())


def test_phrases_equal_a_search_word_by_word(spark):
    r = random.Random(4)
    parts = ["Under the MIT License", "under", "the mit", "License", "Apache License, Version 2", "CC BY-NC", "cc-by", "nc", "İ", "é", "\n", "2.0", "\x7f", "CC BY NC"]
    rows = documents() + [(2000 + i, r.choice([" ", "-", ", "]).join(r.choices(parts, k=r.randint(1, 12))), "a") for i in range(200)]
    rows.append((3000, "cc by nc " * 5000, "a"))
    got = find_licenses(frame(spark, rows).withColumnRenamed("spans", "Licenses")).select("doc_id", "text", "n_words", "licenses").collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall((row.text or "").translate(LOWER))
        want = sorted((i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words)
        assert sorted((m.start, m.label) for m in row.licenses if m.kind == PHRASE) == want


def test_inner_matches_go_unless_their_rule_comes_first(spark):
    got = found(spark, "Licensed under the Apache License, Version 2.0.", "GPL-3.0-or-later", "see the BSD 3-Clause License and the ISC license",
                "released under the GNU Lesser General Public License v2.1", "we occur by name", None, "")
    assert got[0] == [("apache-2", NOTICE, 1, 7), ("apache-2", PHRASE, 3, 6)]
    assert got[1] == [("gpl-3", MENTION, 0, 4)]
    assert [m[0] for m in got[2]] == ["bsd-3", "isc"]
    assert [m[0] for m in got[3]] == ["lgpl-2.1"]
    assert got[4:] == [[], [], []]


def test_no_match_left_lies_inside_another(spark):
    r = random.Random(5)
    parts = ["under the", "mit license", "gpl v3", "or later", "creative commons attribution", "sharealike 4.0", "cc by", "sa 3.0",
             "apache license", "version 2.0", "license identifier", "gnu", "general public license", "x"]
    for matches in found(spark, *[" ".join(r.choices(parts, k=40)) for _ in range(60)]):
        for label, kind, start, end in matches:
            if kind != PHRASE:
                assert not any(k <= kind and s <= start and end <= e and (s, e) != (start, end) for _, k, s, e in matches)
