import math

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tidewater.functions.distributions import t_two_sided_p
from tidewater.plans import videos as v

EXACT = [
    ("video_null_counts", v.VIDEO_NULL_COUNTS_SQL),
    ("verified_status_shares", v.VERIFIED_STATUS_SHARES_SQL),
    ("transcript_length_by_status", v.TRANSCRIPT_LENGTH_BY_STATUS_SQL),
    ("engagement_summary", v.ENGAGEMENT_SUMMARY_SQL),
    ("capped_engagement", v.CAPPED_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[x[0] for x in EXACT])
def test_exact_video_jobs(spark, odd_dir, name, sql):
    assert_same(getattr(v, name)(spark, odd_dir), odd_dir, sql)


def test_correlations_match_numpy(spark, odd_dir):
    got = v.engagement_correlations(spark, odd_dir).toPandas()
    assert len(got) == 36
    pdf = duck(odd_dir, "SELECT * FROM video_claims")
    cols = ["video_duration_sec"] + v.COUNTS
    for r in got.itertuples():
        both = pdf[[r.a, r.b]].dropna().astype(float)
        x, y = both.iloc[:, 0].to_numpy(), both.iloc[:, -1].to_numpy()
        if len(x) < 2 or x.std() == 0 or y.std() == 0:
            assert r.r is None or math.isnan(r.r)
        else:
            assert abs(np.corrcoef(x, y)[0, 1] - r.r) < 1e-9
    sym = got.set_index(["a", "b"])["r"]
    for a in cols:
        for b in cols:
            assert abs(sym[(a, b)] - sym[(b, a)]) < 1e-12


def test_welch(spark, odd_dir):
    got = v.verified_views_ttest(spark, odd_dir).first()
    pdf = duck(odd_dir, "SELECT * FROM video_claims").dropna()
    a = pdf[pdf.verified_status == "verified"].video_view_count.to_numpy()
    b = pdf[pdf.verified_status == "not verified"].video_view_count.to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert (got.n_a, got.n_b) == (len(a), len(b))
    assert abs(got.t - t) < 1e-9 and abs(got.df - df) < 1e-6
    assert abs(got.p_value - t_two_sided_p(t, df)) < 1e-12


def test_upsample_balances(spark, odd_dir):
    got = v.claim_upsample(spark, odd_dir).toPandas()
    counts = got.verified_status.value_counts()
    assert counts.nunique() == 1
    m = counts.iloc[0]
    assert len(got) == 2 * m
    assert not got.duplicated(["row_num", "copy_id"]).any()
    src = duck(odd_dir, "SELECT row_num, verified_status FROM video_claims WHERE COLUMNS(*) IS NOT NULL")
    assert set(got.row_num) <= set(src.row_num)


def test_upsampled_logistic_report(spark, sf01):
    got = v.verified_upsampled_logistic(spark, sf01).toPandas()
    n = duck(sf01, "SELECT count(*) c FROM video_claims WHERE COLUMNS(*) IS NOT NULL").c[0]
    assert got.support.sum() == round(0.25 * n)
    assert ((got[["precision", "recall", "f1"]] >= 0) & (got[["precision", "recall", "f1"]] <= 1)).all().all()


def test_claim_status_classifier(spark, sf01, tmp_path):
    got = v.claim_status_classifier(spark, sf01, str(tmp_path / "report")).toPandas().set_index("row_num")
    want = duck(sf01, """SELECT row_num, claim_status FROM video_claims
                         WHERE COLUMNS(* EXCLUDE claim_status) IS NOT NULL""").set_index("row_num").claim_status
    assert set(got.index) == set(want.index)
    labelled = want[want.isin(["claim", "opinion"])]
    test = got[got.part == "test"]
    assert len(test) == math.ceil(len(labelled) / 4) and set(test.index) <= set(labelled.index)
    assert (got.part == "new").sum() == len(want) - len(labelled)
    assert ((got.claim_probability >= 0.5) == (got.predicted_status == "claim")).all()
    right = (test.predicted_status == labelled[test.index]).mean()
    assert right >= 0.95
    assert abs(spark.read.json(str(tmp_path / "report")).first().accuracy - right) < 1e-9
