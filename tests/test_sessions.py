import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import sessions as s

EXACT = [
    ("purchase_training_set", s.PURCHASE_TRAINING_SET_SQL),
    ("session_hits_flat", s.SESSION_HITS_FLAT_SQL),
    ("product_purchase_lines", s.PRODUCT_PURCHASE_LINES_SQL),
    ("daily_visitors", s.DAILY_VISITORS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[x[0] for x in EXACT])
def test_exact_session_jobs(spark, odd_dir, name, sql):
    assert_same(getattr(s, name)(spark, odd_dir), odd_dir, sql)


def test_visitor_day_products(spark, odd_dir):
    assert_same(s.visitor_day_products(spark, odd_dir), odd_dir, s.VISITOR_DAY_PRODUCTS_SQL)


def test_purchase_ranking_laws(spark, sf01):
    got = s.predicted_purchases_by_country(spark, sf01).toPandas()
    assert len(got) <= 10
    assert got.total_predicted_purchases.is_monotonic_decreasing
    sizes = duck(sf01, """SELECT coalesce(geoNetwork.country, '') AS country, count(*) n FROM web_sessions
                          WHERE date BETWEEN '20170701' AND '20170801' GROUP BY 1""").set_index("country").n
    for r in got.itertuples():
        assert 0 <= r.total_predicted_purchases <= sizes[r.country]


def test_purchase_evaluation_ranges(spark, sf01):
    r = s.purchase_model_evaluation(spark, sf01).first()
    for v in (r.precision, r.recall, r.accuracy, r.f1_score, r.roc_auc):
        assert 0 <= v <= 1
    assert r.log_loss >= 0


def test_purchase_score_lift(spark, sf01):
    got = s.purchase_score_lift(spark, sf01).orderBy("decile").toPandas()
    n, bought = duck(sf01, """SELECT count(*), count(totals.transactions) FROM web_sessions
                              WHERE date BETWEEN '20170701' AND '20170801'""").iloc[0]
    assert list(got.decile) == list(range(1, 11))
    assert list(got.n_sessions) == [n // 10 + (i < n % 10) for i in range(10)]
    assert got.n_purchases.sum() == bought
    assert (got.max_probability[1:].to_numpy() <= got.min_probability[:-1].to_numpy()).all()
    assert abs((got.lift * got.n_sessions).sum() / n - 1) < 1e-9
