"""Chat formatting by exact round trips, vector search against full scans."""

import random

import numpy as np

from tidewater.llm.chat_format import format_chats, loss_text, read_back
from tidewater.llm.vector_search import top_products


def test_every_turn_reads_back(spark):
    # Made-up turns full of the template's own marks.
    r, marks = random.Random(1), ["### ", ": ", "</turn>", "\\", "#", "\n", "é", "user", "</", " ", ":", "$1"]
    rows = [(c, t, r.choice(["user", "assistant", "a: b", "x:", None]), r.choice([None, "".join(r.choices(marks, k=r.randint(0, 12)))]), "x")
            for c in [*range(40), None] for t in range(r.randint(1, 9))]
    rows += [(1, 0, "user", "tie", "x"), (1, None, "assistant", "no turn number", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = format_chats(df).select("conv_id", read_back("formatted").alias("turns"), loss_text("pieces").alias("learnt")).collect()
    assert len(got) == 41
    for row in got:
        want = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [w[2:] for w in want]
        assert row.learnt == "".join(w[3] for w in want if w[2] == "assistant")
    assert format_chats(df.limit(0)).count() == 0


def test_top_products_equal_a_full_scan(spark):
    r = np.random.default_rng(2)
    vectors = [(i, [int(x) for x in r.integers(-40, 40, 8)]) for i in range(600)]
    vectors += [(600 + i, vectors[7][1]) for i in range(30)]
    odd = [(700, None), (701, [1, None]), (None, [1] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>")
    got = top_products(df, df.where("vec_id % 20 = 0 or vec_id = 700"), 5, block=100, query_block=10).collect()
    m, want = np.array([v for _, v in vectors]), []
    for q in range(0, len(vectors), 20):
        best = sorted((-int(m[q] @ m[j]), j) for j in range(len(vectors)) if j != q)[:5]
        want += [(q, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert top_products(df.limit(0), df, 5).count() == 0
    assert top_products(df.where("vec_id < 3"), df.where("vec_id < 2"), 5).count() == 4
