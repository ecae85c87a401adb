import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import employees as e

EXACT = [
    ("employee_clean", e.EMPLOYEE_CLEAN_SQL),
    ("employee_duplicate_report", e.EMPLOYEE_DUPLICATE_REPORT_SQL),
    ("employee_profile", e.EMPLOYEE_PROFILE_SQL),
    ("tenure_outliers", e.TENURE_OUTLIERS_SQL),
    ("attrition_crosstab", e.ATTRITION_CROSSTAB_SQL),
    ("hours_by_attrition", e.HOURS_BY_ATTRITION_SQL),
    ("score_evaluation", e.SCORE_EVALUATION_SQL),
    ("threshold_sweep", e.THRESHOLD_SWEEP_SQL),
    ("error_by_department", e.ERROR_BY_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[x[0] for x in EXACT])
def test_exact_employee_jobs(spark, odd_dir, name, sql):
    # Scores equal in exact arithmetic can round apart differently in two engines,
    # which moves tie counts of the ranking AUC slightly.
    rel = 1e-4 if name == "score_evaluation" else 1e-6
    assert_same(getattr(e, name)(spark, odd_dir), odd_dir, sql, rel=rel)


def test_stratified_split_sizes(spark, sf01):
    got = e.stratified_split(spark, sf01).toPandas()
    clean = duck(sf01, f"SELECT \"left\", count(*) c FROM {e._CLEAN} GROUP BY 1")
    for row in clean.itertuples():
        part = got[got["left"] == row.left]["part"].value_counts()
        assert len(got[got["left"] == row.left]) == row.c
        assert part.get("test", 0) == round(0.2 * row.c)
        assert part.get("validation", 0) == round(0.2 * row.c)


def test_split_independent_of_partitioning(spark, sf01):
    clean = e.clean_employees(spark, sf01)
    a = e.split_parts(clean.repartition(3)).select(*e.CLEAN_COLUMNS, "part").toPandas()
    b = e.split_parts(clean.repartition(11)).select(*e.CLEAN_COLUMNS, "part").toPandas()
    key = e.CLEAN_COLUMNS
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_model_features(spark, sf01):
    got = e.employee_model_features(spark, sf01)
    cols = got.columns
    assert cols[:7] == e.ENCODED_BASE and cols[-1] == "left"
    deps = [c for c in cols if c.startswith("department_")]
    pdf = got.toPandas()
    assert (pdf[deps].sum(axis=1) == 1).all()
    assert set(pdf["salary_code"]) <= {-1, 0, 1, 2}
