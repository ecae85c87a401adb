import os
import tempfile

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import taxi as t
from tidewater.sources.warehouse import unique_name

EXACT = [
    ("load_taxi_trips", t.LOAD_TAXI_TRIPS_SQL),
    ("taxi_integrity_summary", t.TAXI_INTEGRITY_SUMMARY_SQL),
    ("taxi_payment_type_counts", t.TAXI_PAYMENT_TYPE_COUNTS_SQL),
    ("taxi_monthly_revenue", t.TAXI_MONTHLY_REVENUE_SQL),
    ("taxi_tips", t.TAXI_TIPS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[x[0] for x in EXACT])
def test_exact_taxi_jobs(spark, odd_dir, name, sql):
    assert_same(getattr(t, name)(spark, odd_dir), odd_dir, sql)


def test_append_keeps_rows_and_quarantines(spark):
    root = tempfile.mkdtemp(prefix="taxi-load-")
    row = ["1", "2018-01-01 10:00:00", "2018-01-01 10:10:00", "2", "1.5", "1", "N", "1",
           "7.0", "0.5", "0.5", "1.0", "0.0", "0.3", "9.3", "12", "34"]
    # Made-up rows for the test: one good CSV-like row and one with a non-numeric fare.
    bad = list(row)
    bad[8] = "seven"
    src = spark.createDataFrame([row, bad], [f"c{i}" for i in range(17)])
    name = unique_name("trips_test")
    table, quarantine = t.load_trips(spark, src, name, os.path.join(root, "t"), os.path.join(root, "q"))
    assert table.count() == 1 and quarantine.count() == 1
    assert quarantine.first()["fare_amount"] == "seven"
    table, _ = t.load_trips(spark, src.limit(1), name, os.path.join(root, "t"), os.path.join(root, "q"))
    assert table.count() == 2
    assert dict(table.dtypes)["pickup_datetime"] == "timestamp_ntz"


def test_columns_and_their_filled_rows(spark, odd_dir):
    filled = duck(odd_dir, "SELECT count(COLUMNS(*)) FROM taxi_trips").iloc[0].tolist()
    n = duck(odd_dir, "SELECT count(*) FROM taxi_trips").iloc[0, 0]
    got = t.taxi_columns(spark, odd_dir).orderBy("position").collect()
    assert [(r.non_null, r.n_rows) for r in got] == [(x, n) for x in filled]
    assert [(r.column, r.type) for r in got[:2]] == [("vendor_id", "string"), ("pickup_datetime", "timestamp_ntz")]
