"""Document operators against brute-force versions on small odd tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import documents, frame, sentence
from tidewater.llm.decontamination import edits_to_fit, find_leaks
from tidewater.llm.line_templates import drop_template_lines
from tidewater.llm.mixing import mix_to_weights, word_targets
from tidewater.llm.near_dups import drop_near_duplicates, near_duplicates
from tidewater.llm.personal_data import find_personal_data, fit_candidates
from tidewater.llm.repeats import _rotations, remove_repeats, repeated_starts
from tidewater.llm.sharding import shard_by_size
from tidewater.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows)


def test_shards_are_whole_even_and_gapless(docs, rows):
    got = shard_by_size(docs, 4).toPandas()
    assert len(got) == len(rows)
    assert got["size"].sum() == sum(len((t or "").encode()) + 16 for _, t, _ in rows)
    by = got.groupby("shard")
    assert all(sorted(g) == list(range(len(g))) for _, g in by["slot"])
    assert by["size"].sum().sort_values().iloc[:-1].max() <= 1.3 * got["size"].sum() / 4
    small = got[got["size"] < got["size"].sum() / 100].dropna(subset=["text"])
    assert small.groupby("text")["shard"].nunique().max() == 1


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert word_targets([100, 100, 100], [1, 2, 3], 3).tolist() == [50, 100, 150]
    assert word_targets([1000, 10, 90], [1, 2, 3], 3) == pytest.approx([800, 30, 270])
    assert word_targets([], [], 3).tolist() == []


def test_mix_comes_near_its_targets(docs, rows):
    got = mix_to_weights(docs).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    assert got["size"].sum() == sum(len((t or "").split()) for _, t, _ in rows)
    for _, part in got.groupby(got["source"].fillna("~")):
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= 0.05 * part["target"].iloc[0] + 5
    again = mix_to_weights(docs.repartition(5)).toPandas()
    assert Counter(zip(got["text"], got["copies"])) == Counter(zip(again["text"], again["copies"]))


def _components(rows, n, percent):
    sets = []
    for _, t, _ in rows:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1)))})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, row in enumerate(rows):
        least[find(i)].append(row[0])
    return Counter((row[0], len(sets[i]), min((k for k in least[find(i)] if k is not None), default=None))
                   for i, row in enumerate(rows))


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, n):
    got = near_duplicates(docs, n_words=n).toPandas().astype(object)
    got = got.where(got.notna(), None)
    assert Counter(zip(got["key"], got["n_shingles"], got["component_id"])) == _components(rows, n, 80)


def test_long_chains_and_edited_copies_keep_every_link(spark):
    r = random.Random(4)
    words = sentence(r, 90).split()
    rows = []
    for i in range(60):  # each text replaces two more words of the one before it
        words[(2 * i) % 90], words[(2 * i + 1) % 90] = f"new{i}", f"other{i}"
        rows.append((i, " ".join(words), "a"))
    base = sentence(r, 120).split()
    for i in range(60):  # copies with ever more edits: many are just under the limit
        edited = list(base)
        for at in r.sample(range(120), i // 4):
            edited[at] = f"edit{i}"
        rows.append((100 + i, " ".join(edited), "a"))
    got = near_duplicates(frame(spark, rows)).toPandas()
    assert Counter(zip(got["key"], got["n_shingles"], got["component_id"])) == _components(rows, 2, 80)


def test_one_row_of_each_group_stays(docs, rows):
    kept = drop_near_duplicates(docs).toPandas()
    assert kept["doc_id"].is_unique and set(kept.columns) == set(docs.columns)
    groups = {c for (_, m, c) in _components(rows, 5, 80) if m}
    assert set(kept.dropna(subset=["text"])["doc_id"].dropna()) >= {g for g in groups if g is not None}


def test_edited_benchmark_items_are_found(spark):
    r = random.Random(4)
    items = [(i, sentence(r, r.randint(12, 60))) for i in range(30)] + [(90, None), (91, "far too short"), (None, sentence(r, 20))]
    rows, planted = [], set()
    for d in range(120):
        text = sentence(r, 80)
        if d % 2:
            i, item = items[d % 30]
            words = item.split()
            for _ in range(d % 3 and len(words) // 10):
                words[r.randrange(len(words))] = "other"
            text = f"{text}. {' '.join(words).upper()}! {sentence(r, 40)}"
            planted.add((d, i))
        rows.append((d, text, "a"))
    found = find_leaks(frame(spark, rows + [(900, None, "a"), (901, "", "a")]), spark.createDataFrame(items, "item_id long, text string"), block=3000)
    got = {(row.doc_id, x.item) for row in found.select("doc_id", "leaks").collect() for x in row.leaks}
    assert got <= planted and len(got) >= 0.95 * len(planted)


def test_recall_holds_for_items_of_any_length(spark):
    # Made-up items of 1 to 2,000 words, each hidden in one document with a sixth of its words edited.
    r = random.Random(14)

    def words(n: int) -> list[str]:
        return ["".join(r.choices("abcdefghijkl", k=8)) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([1, 2, 7] * 3 + [8, 20, 60, 127, 128, 129, 250, 500, 1000, 2000] * 6)]
    rows, allowed = [], {}
    for i, text in items:
        own = text.split()
        for at in r.sample(range(len(own)), len(own) // 6 if len(own) > 7 else 0):
            own[at] = "edited"
        rows.append((i, " ".join([*words(50), *own, *words(50)]), "a"))
        rows.append((1000 + i, " ".join([*words(50), *own[:len(own) // 2], *words(50)]), "a"))
        allowed[i] = len(own) // 6 if len(own) > 7 else 0
    found = find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).select("doc_id", "leaks").collect()
    got = {(row.doc_id, x.item): (x.edits, x.start) for row in found for x in row.leaks}
    assert {d for d, _ in got if d >= 1000} <= {1000, 1003, 1006} and all(got[i, i][0] <= n for i, n in allowed.items() if (i, i) in got)
    assert all(got[i, i] == (0, 50) for i in range(9))
    assert len([i for i, _ in items if (i, i) in got]) >= 0.95 * len(items)


def test_edits_to_fit_counts_words():
    words = np.arange(10, dtype=np.uint64)
    assert edits_to_fit(words, np.concatenate([[77, 78], words, [79]])) == 0
    assert edits_to_fit(words, np.delete(words, 4)) == 1
    assert edits_to_fit(words, np.insert(np.where(words == 2, 99, words), 7, 55)) == 2


@pytest.mark.parametrize("length", [1, 2, 3, 7, 8, 9, 16, 40, 100])
def test_repeated_starts_equal_counting(length):
    r = random.Random(length)
    text = bytes(r.choice(b"ab\xff") for _ in range(300)) + b"\xff"
    text += text[50:200] + b"\xff" + b"a" * 120 + b"\xff"
    count = Counter((text * 2)[i:i + length] for i in range(len(text)))
    want = [count[(text * 2)[i:i + length]] > 1 for i in range(len(text))]
    assert repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == want


def test_sorting_settles_more_than_half_of_the_search():
    r = random.Random(4)
    text = bytes(r.choice(b"ab") for _ in range(200)) * 2 + bytes(r.choice(b"ab") for _ in range(200)) + b"\xff"
    order, first, shared = _rotations(np.frombuffer(text, np.uint8), 100)
    assert shared == 64
    prefixes = [(text * 2)[i:i + shared] for i in order]
    assert prefixes == sorted(prefixes)
    assert first.tolist() == [i for i, p in enumerate(prefixes) if not i or p != prefixes[i - 1]]


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 100])
def test_repeats_equal_brute_force(spark, rows, bucket_bytes):
    r, length, count = random.Random(8), 60, Counter()
    # One passage in many surroundings outgrows the smaller bucket.
    passage = sentence(r, 20)
    rows = rows + [(2000 + i, f"{sentence(r, 15)} {passage} {sentence(r, 15)}", "a") for i in range(60)]
    docs = frame(spark, rows)
    raw = [(t or "").encode() for _, t, _ in rows]
    for b in raw:
        count.update(b[i:i + length] for i in range(len(b) - length + 1))
    want = Counter()
    for (key, _, _), b in zip(rows, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if count[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[key, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeats(docs, length=length, bucket_bytes=bucket_bytes).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == want


def test_personal_data_rules_and_secrets(spark):
    # All addresses, numbers and keys are made up for the test.
    r, key = random.Random(2), lambda n: "".join(random.Random(n).choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'{sentence(r, 9)} token = "{key(i)}" {sentence(r, 4)} {"x" * 30} {r.randrange(10**9, 10**10)}', "a") for i in range(300)]
    rows += [(900, None, "a"), (901, "", "a"),
             (902, "é a@b.co_x@y.org 1.2.3.400 01.2.3.4 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-0199", "a")]
    got = {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans] for row in find_personal_data(frame(spark, rows)).collect()}
    assert got[900] == got[901] == []
    assert [s for s in got[902] if s[0] in ("email", "ip", "phone")] == [
        ("email", 2, 8), ("email", 8, 16), ("ip", 27, 35), ("phone", 76, 93)]
    text = rows[5][1]
    assert ("secret", text.index('"') + 1, text.index('"') + 41) in got[5]
    assert not any(k == "secret" and rows[i][1][a] == "x" for i in range(300) for k, a, _ in got[i])


def test_address_parts_of_many_zeros(spark):
    # Made-up addresses: only the value of a part counts, however many zeros stand before it.
    texts = [f"at 10.{'0' * 5000}7.1.2 now", f"at 10.{'0' * 5000}.1.2 now", f"at 10.{'0' * 5000}256.1.2 now"]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    got = {r.doc_id: [s.kind for s in r.spans if s.certain] for r in find_personal_data(frame(spark, rows)).collect()}
    assert [got[i].count("ip") for i in range(3)] == [1, 1, 0]


def test_recurring_templates_go_and_other_lines_stay(spark):
    r = random.Random(3)
    rows = [(i, f"{sentence(r, 8)}\nPage {i} of the {r.choice(['old', 'new'])} user manual\n\nshort one", "a") for i in range(12)]
    rows += [(900, None, "a"), (901, "", "a")]
    got = {row.doc_id: row for row in drop_template_lines(frame(spark, rows)).collect()}
    for i, text, _ in rows[:12]:
        lines = text.split("\n")
        assert got[i].text == "\n".join([lines[0], lines[2]]) and (got[i].n_lines, got[i].n_dropped) == (4, 2)
    assert got[900].text is None and got[901].text == "" and got[900].n_lines == 0


def test_every_template_of_a_leaf_is_found(spark):
    r = random.Random(7)
    rows = [(i, f"{sentence(r, 9)}\nThis page was last changed on a Monday morning", "a") for i in range(20)]
    rows += [(100 + i, f"{sentence(r, 9)}\nThis page was printed for {sentence(r, 1)}x{'abcdefghijkl'[i]} by our shop", "a") for i in range(12)]
    rows += [(200 + i, f"{sentence(r, 9)}\nThis page was {sentence(r, 6)}", "a") for i in range(5)]
    got = {row.doc_id: row.text for row in drop_template_lines(frame(spark, rows)).collect()}
    assert all(got[i] == (text if i >= 200 else text.split("\n")[0]) for i, text, _ in rows)


def test_a_shared_opening_makes_no_template(spark):
    r = random.Random(8)
    rows = [(i, f"{sentence(r, 9)}\nOne of the {' '.join(f'{w}{i}'.translate(str.maketrans('0123456789', 'klmnopqrst')) for w in 'xyz')}", "a")
            for i in range(12)]
    got = {row.doc_id: row.text for row in drop_template_lines(frame(spark, rows)).collect()}
    assert got == {i: text for i, text, _ in rows}


def test_short_lines_and_copied_passages_recur(spark):
    r = random.Random(6)
    passage = sentence(r, 60)
    rows = [(i, f"{sentence(r, 9)}\nAll rights reserved.\n \nPart {i}", "a") for i in range(12)]
    rows += [(20 + i, f"{sentence(r, 9)}\n{passage}", "a") for i in range(3)]
    copied = f"{sentence(r, 70)}\n{sentence(r, 9)}"
    rows += [(30, copied, "a"), (31, copied, "a")]
    got = {row.doc_id: row.text for row in drop_template_lines(frame(spark, rows)).collect()}
    for i, text, _ in rows[:12]:
        assert got[i] == text.replace("\nAll rights reserved.", "")
    assert sorted(passage in got[20 + i] for i in range(3)) == [False, False, True]
    assert got[30] == got[31] == copied


def test_toxicity_generalises_to_held_out_rows(spark):
    r = random.Random(5)
    rows = [(i, sentence(r, 40) + (" vile brute " if i % 4 == 0 else " ") + sentence(r, 20), "a") for i in range(1200)]
    df = frame(spark, rows + [(5000, None, "a"), (5001, "", "a")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {row.doc_id: row.score for row in score_toxicity(df, fit_toxicity(df, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(800, 1200)]) > 0.98
    assert got[5000] == got[5001] and 0 <= got[5000] < 0.5


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (shard_by_size(none, 4), mix_to_weights(none), near_duplicates(none), drop_near_duplicates(none),
                find_leaks(none, items), remove_repeats(none), find_personal_data(none), drop_template_lines(none),
                score_toxicity(none, fit_toxicity(none, labels))):
        assert out.count() == 0
    assert find_leaks(docs, items).where("size(leaks) > 0").count() == 0
    assert {row.score for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {0.5}


def test_personal_data_learns_from_every_text(spark):
    # Made-up tokens and keys: one candidate in each of 12,060 texts.
    rows = [(i, f"see {'y' * 20}{i:x} there", "a") for i in range(12_000)]
    rows += [(i, f'secret = "{i:x}{"deadbeef" * 4}"', "a") for i in range(12_000, 12_060)]
    model, threshold = fit_candidates(frame(spark, rows))
    assert threshold <= 1
    assert model.trees[0][0].sums[0, 2] == pytest.approx(12_060 * 2 / 3, rel=0.05)  # a third sets the threshold
