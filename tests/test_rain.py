import datetime as dt
import os
import tempfile

from tests.oracle import assert_same
from tidewater.plans import rain
from tidewater.sources.warehouse import expire_partitions, replace_table_as, unique_name


def test_rain_table_matches_sql(spark, odd_dir):
    assert_same(rain.rain_days_partitioned_load(spark, odd_dir), odd_dir, rain.RAIN_DAYS_PARTITIONED_LOAD_SQL)


def test_rainiest_day_matches_sql_and_reads_one_partition(spark, odd_dir):
    got = rain.stations_on_rainiest_day(spark, odd_dir)
    assert_same(got, odd_dir, rain.STATIONS_ON_RAINIEST_DAY_SQL)
    assert "PartitionFilters: [isnotnull(date" in got._jdf.queryExecution().toString()


def test_expire_drops_old_days(spark):
    rows = [(dt.date(2024, 12, 30), "A", 1.0), (dt.date(2024, 10, 1), "A", 2.0), (dt.date(2024, 11, 2), "B", 3.0)]
    df = spark.createDataFrame(rows, "date date, station_name string, prcp double")
    name = unique_name("rain_test")
    root = tempfile.mkdtemp(prefix="rain-")
    replace_table_as(spark, name, df, os.path.join(root, "t"), comment="test", partition_cols=["date"])
    dropped = expire_partitions(spark, name, "date", dt.date(2024, 12, 31), 60)
    assert dropped == ["2024-10-01"]
    assert sorted(r.prcp for r in spark.table(name).collect()) == [1.0, 3.0]
    # the dropped partition's files are still there: only the catalog forgets it
    assert any("2024-10-01" in d for d in os.listdir(os.path.join(root, "t")))


def test_station_report_sorted(spark, sf01):
    got = rain.station_rain_by_day(spark, sf01).toPandas()
    assert got["date"].is_monotonic_decreasing
    assert (got["partition_age"] < 60).all()
