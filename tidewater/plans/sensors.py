"""Road-sensor jobs: parsed readings, sliding-window speed averages as streams, the
ingestion-lag report, and reads of the average-speeds table (newest rows, as of a
moment)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table
from tidewater.sources.warehouse import read_as_of
from tidewater.streaming import sensors as S

# A moment inside the readings' two days, for the as-of read.
DEFAULT_AS_OF = dt.datetime(2024, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def _parsed(spark: SparkSession, sf_dir: str) -> tuple[str, str]:
    root = fresh_dir(spark, "sensor_streams")
    parsed = f"{root}/parsed"
    S.run_parse_stream(spark, sf_dir, parsed, f"{root}/checkpoints/parse")
    return root, parsed


def parse_sensor_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed readings, one per message id whose first-published copy is well formed."""
    _, parsed = _parsed(spark, sf_dir)
    return S.readings(spark, parsed)


def average_speeds_table(spark: SparkSession, sf_dir: str, minutes: float = 60, speedup: float = 60) -> DataFrame:
    """Run both stream stages over the message table and return the average-speeds
    table (with its ``ingested_at`` write stamps)."""
    root, parsed = _parsed(spark, sf_dir)
    size, slide = S.window_spec(minutes, speedup)
    S.run_sliding_average_stream(spark, parsed, f"{root}/average_speeds", f"{root}/checkpoints/average_speeds",
                                 size, slide)
    return S.window_table(spark, f"{root}/average_speeds")


def lane_speed_sliding_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean speed per sensor over 60 s windows every 30 s of publish time."""
    return average_speeds_table(spark, sf_dir).drop("ingested_at")


def lane_speed_event_time_avg(spark: SparkSession, sf_dir: str, lateness: str = "5 minutes") -> DataFrame:
    """Mean speed per sensor over sliding windows of reading time, admitting readings
    published up to ``lateness`` after the window's end."""
    root, parsed = _parsed(spark, sf_dir)
    size, slide = S.window_spec()
    S.run_event_time_stream(spark, parsed, f"{root}/event_time_speeds", f"{root}/checkpoints/event_time",
                            size, slide, lateness)
    return S.window_table(spark, f"{root}/event_time_speeds")


def sensor_lag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per publish minute: messages, ingestion lag and the lag alert."""
    first = S.first_copies_batch(read_table(spark, sf_dir, "sensor_messages"))
    return S.lag_report(S.parse_messages(first).where("well_formed"))


def latest_lane_speeds(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The n rows with the latest window end (ties by sensor id) and the latest end."""
    table = average_speeds_table(spark, sf_dir)
    latest = table.agg(F.max("window_end").alias("latest"))
    top = table.orderBy(F.desc("window_end"), "sensorId").limit(n).select("window_end", "sensorId", "speed")
    return top.join(F.broadcast(latest), F.lit(True), "inner")


def lane_speeds_as_of(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The average-speeds table as it stood at ``as_of``: a window row exists from the
    moment its window ended."""
    table = average_speeds_table(spark, sf_dir)
    return read_as_of(table, "window_end", as_of).select("window_start", "window_end", "sensorId", "speed")


def congestion_episodes(readings: DataFrame, slow: float = 45) -> DataFrame:
    """Unbroken runs of readings below ``slow`` per sensor: first and last reading, the next
    one after them, their number and the lowest speed. Readings of one moment are one."""
    order = Window.partitionBy("sensor_id").orderBy("ts")
    moments = readings.groupBy("sensor_id", "ts").agg(F.min("speed").alias("speed"))
    runs = moments.select("*", F.lead("ts").over(order).alias("next_ts"), F.count_if(F.col("speed") >= slow).over(order).alias("run"))
    return runs.where(F.col("speed") < slow).groupBy("sensor_id", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.max_by("next_ts", "ts").alias("cleared_ts"),
        F.count(F.lit(1)).alias("n_readings"), F.min("speed").alias("min_speed")).drop("run")


def lane_congestion_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Traffic jams per lane sensor, from the parsed message stream."""
    return congestion_episodes(parse_sensor_messages(spark, sf_dir))


# DuckDB SQL stating what the batch form of the sensor jobs returns; the tests compare with it.
_FIRST = """(SELECT message_id, arg_min(publish_time, (publish_time, data)) AS publish_time,
    arg_min(data, (publish_time, data)) AS data FROM sensor_messages GROUP BY message_id)"""

_PARSED = f"""(SELECT message_id, publish_time, string_split(data, ',') AS f, data FROM {_FIRST})"""

_TYPED = f"""(SELECT message_id, publish_time,
    CASE WHEN len(f) = 7 THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts_ntz,
    CASE WHEN len(f) = 7 THEN TRY_CAST(f[2] AS DOUBLE) END AS latitude,
    CASE WHEN len(f) = 7 THEN TRY_CAST(f[3] AS DOUBLE) END AS longitude,
    CASE WHEN len(f) = 7 THEN f[4] END AS highway, CASE WHEN len(f) = 7 THEN f[5] END AS direction,
    CASE WHEN len(f) = 7 THEN TRY_CAST(f[6] AS BIGINT) END AS lane,
    CASE WHEN len(f) = 7 THEN TRY_CAST(f[7] AS DOUBLE) END AS speed,
    CASE WHEN len(f) = 7 THEN concat_ws(',', f[2], f[3], f[4], f[5], f[6]) END AS sensor_id
  FROM {_PARSED})"""

PARSE_SENSOR_MESSAGES_SQL = f"""
SELECT message_id, publish_time, timezone('UTC', ts_ntz) AS ts, latitude, longitude, highway, direction, lane,
  speed, sensor_id
FROM {_TYPED}
WHERE ts_ntz IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND lane IS NOT NULL
  AND speed IS NOT NULL AND isfinite(speed)
"""

SENSOR_LAG_REPORT_SQL = f"""
WITH r AS ({PARSE_SENSOR_MESSAGES_SQL}),
l AS (SELECT date_trunc('minute', publish_time) AS minute,
        (epoch_us(publish_time) - epoch_us(ts)) / 1e6 AS lag FROM r)
SELECT minute, count(*) AS n_messages, avg(lag) AS mean_lag, max(lag) AS max_lag, min(lag) > 5 AS alert
FROM l GROUP BY minute
"""

LANE_SPEED_SLIDING_AVG_SQL = f"""
WITH r AS ({PARSE_SENSOR_MESSAGES_SQL}),
w AS (SELECT *, to_timestamp(floor(epoch_ms(publish_time) / 30000) * 30 - k * 30) AS window_start
      FROM r, (VALUES (0), (1)) t(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, latitude, longitude, highway,
  direction, lane, avg(speed) AS speed, sensor_id AS sensorId
FROM w GROUP BY window_start, sensor_id, latitude, longitude, highway, direction, lane
"""

LANE_SPEED_EVENT_TIME_AVG_SQL = f"""
WITH r AS ({PARSE_SENSOR_MESSAGES_SQL}),
w AS (SELECT *, to_timestamp(floor(epoch_ms(ts) / 30000) * 30 - k * 30) AS window_start
      FROM r, (VALUES (0), (1)) t(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, sensor_id AS sensorId,
  count(*) AS n_readings, avg(speed) AS speed
FROM w WHERE publish_time <= window_start + INTERVAL 60 SECOND + INTERVAL 5 MINUTE
GROUP BY window_start, sensor_id
"""

LANE_CONGESTION_EPISODES_SQL = f"""
WITH r AS (SELECT sensor_id, ts, min(speed) AS speed FROM ({PARSE_SENSOR_MESSAGES_SQL}) GROUP BY 1, 2),
n AS (SELECT *, lead(ts) OVER w AS next_ts, row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, speed < 45 ORDER BY ts) AS run
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts))
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, arg_max_null(next_ts, ts) AS cleared_ts, count(*) AS n_readings, min(speed) AS min_speed
FROM n WHERE speed < 45 GROUP BY sensor_id, run
"""
