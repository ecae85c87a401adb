import gzip

import pytest

from tests.oracle import assert_same
from tidewater.plans import reports


@pytest.mark.parametrize("job, sql", [
    (reports.requests_by_protocol, reports.REQUESTS_BY_PROTOCOL_SQL),
    (reports.industry_company_maxima, reports.INDUSTRY_COMPANY_MAXIMA_SQL),
    (reports.station_name_conflicts, reports.STATION_NAME_CONFLICTS_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_report_equals_its_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_gzip_logs_are_counted(spark, tmp_path):
    # Made-up log lines.
    with gzip.open(tmp_path / "log.gz", "wt") as f:
        f.write('h - - [x] "GET /a HTTP/1.1" 200 1\nh - - [x] "GET /a http/1.1  " 200 1\nh - - [x] "-" 400 1\n\n')
    got = {tuple(r) for r in reports.protocol_requests_of_files(spark, str(tmp_path / "log.gz")).collect()}
    assert got == {("HTTP/1.1", 2), (None, 2)}


def test_employee_profile_equals_pandas(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/employees.parquet").toPandas()
    got = {r["column"]: r for r in reports.employee_describe_all(spark, odd_dir).collect()}
    assert set(got) == set(raw.columns)
    for c in raw.columns:
        assert (got[c]["n"], got[c]["n_distinct"]) == (raw[c].count(), raw[c].nunique())
    for c in ("Department", "salary"):
        counts = raw[c].value_counts()
        assert (got[c]["top"], got[c]["freq"]) == (min(counts[counts == counts.max()].index), counts.max())
    assert got["left"]["top"] is None


def test_protocols_keep_white_space_apart(spark, tmp_path):
    # Made-up log lines; the tab belongs to the second one's protocol.
    lines = ['a "GET / HTTP/1.1" 200', 'a "GET / HTTP/1.1\t" 200', 'a "GET / http/1.1" 200', "cut"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "access_log.parquet"))
    want = [("HTTP/1.1", 2), ("HTTP/1.1\t", 1), ("None", 1)]
    for _ in range(2):
        got = reports.requests_by_protocol(spark, str(tmp_path))
        assert sorted((str(r.protocol), r.n_requests) for r in got.collect()) == want
        assert sum(r.n_requests for r in spark.table("requests_by_protocol").collect()) == 4
