from tests.oracle import duck
from tidewater.plans import documents as d


def _lines(text):
    return text.splitlines() if text else []


def test_marker_score_matches_python(spark, odd_dir, tmp_path):
    got = d.marker_line_score(spark, odd_dir, out_path=str(tmp_path / "out")).first()
    docs = duck(odd_dir, "SELECT text FROM documents")
    n = sum(1 for t in docs.text if t is not None for line in _lines(t) if "FIXME" in line or "TODO" in line)
    assert got.n_lines == n
    assert got.score == n * 7.5
    assert (tmp_path / "out").exists()


def test_marker_empty_weights_use_count(spark, odd_dir, tmp_path):
    empty = spark.createDataFrame([], "name string, weight double")
    got = d.marker_line_score(spark, odd_dir, weights=empty, out_path=str(tmp_path / "o")).first()
    assert got.score == got.n_lines


def test_split_lines_edge_cases(spark):
    # Made-up texts for the test: CR LF, a trailing break, separators and empty text.
    texts = ["a\r\nb\n", "", "x y\x1cz", "one", "\n\nTODO\r", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(d.split_lines("text")).collect()]
    want = [None if t is None else _lines(t) for t in texts]
    assert got == want


def test_word_count_matches_python(spark, odd_dir, tmp_path):
    got = {r.word: r.n for r in d.word_count(spark, odd_dir, out_path=str(tmp_path / "wc")).collect()}
    docs = duck(odd_dir, "SELECT text FROM documents")
    want = {}
    for t in docs.text:
        if t is None:
            continue
        for w in t.split():
            want[w] = want.get(w, 0) + 1
    assert got == want
