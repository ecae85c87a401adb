import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from tidewater.plans import sensors as p
from tidewater.streaming import sensors as S


def test_parse_matches_sql(spark, odd_dir):
    assert_same(p.parse_sensor_messages(spark, odd_dir), odd_dir, p.PARSE_SENSOR_MESSAGES_SQL)


def test_lag_report_matches_sql(spark, odd_dir):
    assert_same(p.sensor_lag_report(spark, odd_dir), odd_dir, p.SENSOR_LAG_REPORT_SQL)


def test_sliding_average_covers_every_window(spark, odd_dir):
    assert_same(p.lane_speed_sliding_avg(spark, odd_dir), odd_dir, p.LANE_SPEED_SLIDING_AVG_SQL)


def test_event_time_rule(spark, sf01):
    got = p.lane_speed_event_time_avg(spark, sf01).toPandas()
    r = duck(sf01, p.PARSE_SENSOR_MESSAGES_SQL)
    r["ts"] = pd.to_datetime(r["ts"]).dt.tz_localize(None)
    r["publish_time"] = pd.to_datetime(r["publish_time"]).dt.tz_localize(None)
    rows = []
    for k in (0, 1):
        start = r["ts"].dt.floor("30s") - pd.Timedelta(seconds=30 * k)
        end = start + pd.Timedelta(seconds=60)
        ok = r["publish_time"] <= end + pd.Timedelta(minutes=5)
        rows.append(pd.DataFrame({"window_start": start[ok], "sensorId": r["sensor_id"][ok], "speed": r["speed"][ok]}))
    want = pd.concat(rows).groupby(["window_start", "sensorId"]).speed.agg(["count", "mean"]).reset_index()
    got["window_start"] = pd.to_datetime(got["window_start"])
    m = want.merge(got, on=["window_start", "sensorId"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["count"] == m["n_readings"]).all()
    assert ((m["mean"] - m["speed"]).abs() < 1e-9).all()


def test_restart_neither_loses_nor_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="sensor-restart-")
    parsed, cp = os.path.join(root, "parsed"), os.path.join(root, "cp")
    S.run_parse_stream(spark, sf001, parsed, cp)
    first = spark.read.parquet(parsed).count()
    S.run_parse_stream(spark, sf001, parsed, cp)
    again = spark.read.parquet(parsed)
    assert again.count() == first
    assert again.select("message_id").distinct().count() == first
    ids = duck(sf001, "SELECT count(DISTINCT message_id) n FROM sensor_messages").n[0]
    assert first == ids


def test_quarantine_keeps_raw_text(spark, sf001):
    root = tempfile.mkdtemp(prefix="sensor-q-")
    S.run_parse_stream(spark, sf001, os.path.join(root, "parsed"), os.path.join(root, "cp"))
    q = S.quarantine(spark, os.path.join(root, "parsed")).toPandas()
    good = S.readings(spark, os.path.join(root, "parsed")).count()
    assert len(q) + good == duck(sf001, "SELECT count(DISTINCT message_id) n FROM sensor_messages").n[0]
    assert q["raw"].notna().all()


def test_latest_and_as_of(spark, sf001):
    latest = p.latest_lane_speeds(spark, sf001).toPandas()
    assert len(latest) <= 100
    assert (latest["window_end"] <= latest["latest"]).all()
    as_of = p.lane_speeds_as_of(spark, sf001).toPandas()
    assert (pd.to_datetime(as_of["window_end"]) <= pd.Timestamp("2024-03-05 00:00:00")).all()


def test_replayed_batch_rewrites_same_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="sensor-replay-")
    parsed = os.path.join(root, "parsed")
    msgs = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet"))
    half = msgs.where(F.col("publish_time") < F.lit("2024-03-05 00:00:00").cast("timestamp"))
    rest = msgs.where(F.col("publish_time") >= F.lit("2024-03-05 00:00:00").cast("timestamp"))
    S.parse_batch(spark, half, 0, parsed)
    S.parse_batch(spark, rest, 1, parsed)
    n = spark.read.parquet(parsed).count()
    S.parse_batch(spark, rest, 1, parsed)  # the same batch again, as after a failure
    again = spark.read.parquet(parsed)
    assert again.count() == n
    assert again.select("message_id").distinct().count() == n


def test_drained_window_yields_to_stream(spark, tmp_path):
    # Made-up window rows: one window both drained and later streamed.
    root = str(tmp_path / "t")
    cols = "window_start timestamp, window_end timestamp, sensorId string, speed double"
    spark.createDataFrame([(dt.datetime(2024, 3, 4, 0, 0, 0), dt.datetime(2024, 3, 4, 0, 1, 0), "s", 50.0)],
                          cols).write.parquet(root + "/stream")
    spark.createDataFrame([(dt.datetime(2024, 3, 4, 0, 0, 0), dt.datetime(2024, 3, 4, 0, 1, 0), "s", 40.0),
                           (dt.datetime(2024, 3, 4, 0, 0, 30), dt.datetime(2024, 3, 4, 0, 1, 30), "s", 45.0)],
                          cols).write.parquet(root + "/drained")
    got = sorted((str(r.window_start), r.speed) for r in S.window_table(spark, root).collect())
    assert got == [("2024-03-04 00:00:00", 50.0), ("2024-03-04 00:00:30", 45.0)]


def test_event_time_matches_sql(spark, odd_dir):
    assert_same(p.lane_speed_event_time_avg(spark, odd_dir), odd_dir, p.LANE_SPEED_EVENT_TIME_AVG_SQL)


def test_a_copy_from_hours_later_gives_no_second_row(spark, tmp_path):
    # Made-up messages: the second file repeats an id two hours later, with other data.
    line = "2024-03-04 10:00:00,1.0,2.0,5,N,1,{}"
    def deliver(name, *rows):
        df = spark.createDataFrame([(i, dt.datetime(2024, 3, 4, hour), line.format(speed)) for i, hour, speed in rows], S.MESSAGE_SCHEMA)
        df.coalesce(1).write.parquet(str(tmp_path / name))
        (tmp_path / "in" / name).mkdir(parents=True)
        next((tmp_path / name).glob("part-*")).rename(tmp_path / "in" / name / "sensor_messages.parquet")
        S.run_parse_stream(spark, str(tmp_path / "in" / "*"), str(tmp_path / "parsed"), str(tmp_path / "cp"))
    deliver("a", ("m1", 10, 50), ("m2", 10, 51))
    deliver("b", ("m1", 12, 99), ("m3", 12, 52), ("m3", 13, 98))
    got = sorted((r.message_id, r.speed) for r in S.readings(spark, str(tmp_path / "parsed")).collect())
    assert got == [("m1", 50.0), ("m2", 51.0), ("m3", 52.0)]


@pytest.fixture(scope="module")
def many_files(spark, odd_dir, tmp_path_factory):
    """The odd messages as a folder of four files."""
    folder = str(tmp_path_factory.mktemp("many-files"))
    spark.read.parquet(f"{odd_dir}/sensor_messages.parquet").repartition(4).write.parquet(f"{folder}/sensor_messages.parquet")
    return folder


@pytest.mark.parametrize("job", ["parse_sensor_messages", "lane_speed_sliding_avg", "lane_speed_event_time_avg", "latest_lane_speeds",
                                 "lane_speeds_as_of", "lane_congestion_episodes"])
def test_a_table_of_many_files_gives_the_rows_of_one_file(spark, odd_dir, many_files, job):
    got, want = (getattr(p, job)(spark, d).toPandas() for d in (many_files, odd_dir))
    assert len(got) and rows_of(got) == rows_of(want)
