"""The conversation trie against a plain recursive one."""

import hashlib
import random
from collections import defaultdict

from tidewater.llm.jobs import shared_openings


def brute(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].add(c)
        ends[tuple(said[c])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        words = len(p[-1][1].split()) if p else 0
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * words + sum(saved[q] for q in children[p])
    return sorted(((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p],
                    saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members), key=str)


def test_trie_equals_brute_force(spark):
    # Made-up turns: shared openings, a long conversation held twice, repeats, ties and nulls.
    r = random.Random(3)
    opening = [("user", f"word {i} é") for i in range(70)]
    said = {c: opening[:r.randint(0, 6)] + [(r.choice(["user", "assistant"]), " ".join("ab"[: r.randint(0, 2)]))
                                             for _ in range(r.randint(0, 3))] for c in range(60)}
    said |= {100: opening, 101: opening[:], 102: opening[:50] + [("user", "x y z")], 10_000: opening, 103: [], -5: opening[:2]}
    rows = [(c, t, role or None, text or None, "x") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x"), (104, None, "user", "no number", "x"), (104, 3, None, None, "x"), (104, 3, None, None, "x")]
    said[104] = [("user", "no number"), ("", ""), ("", "")]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    assert sorted(map(tuple, shared_openings(df, ids).collect()), key=str) == brute(said)
    alone = {c: turns for c, turns in said.items() if turns}
    assert sorted(map(tuple, shared_openings(df).collect()), key=str) == brute(alone)
    assert shared_openings(df.limit(0)).count() == 0


def test_one_long_conversation_is_ordered_in_chunks(spark):
    said = {1: [("user", str(i)) for i in range(2500)]}
    said[2] = said[1][:1500]
    df = spark.createDataFrame([(c, t, *turn) for c, turns in said.items() for t, turn in enumerate(turns)],
                               "conv_id long, turn long, role string, text string").repartition(7)
    assert sorted(map(tuple, shared_openings(df).collect()), key=str) == brute(said)
