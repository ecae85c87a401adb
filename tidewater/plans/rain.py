"""Station rainfall from yearly weather shards into a day-partitioned table that
keeps only recent days, and the daily report over it.

Shards are picked by a textual suffix range before the scan; station names come
from a one-name-per-station lookup (a grouped aggregate, so repeated station ids
never multiply rows) joined as a size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import bounded_broadcast
from tidewater.operators.profiling import arg_max_row
from tidewater.session import fresh_dir
from tidewater.sources.files import scan_partition
from tidewater.sources.tables import read_table, scan_shards
from tidewater.sources.warehouse import expire_partitions, replace_table_as, unique_name

# Precipitation at or above this value (inches) marks an unknown reading.
PRCP_UNKNOWN = 99.9
RETENTION_DAYS = 60
DEFAULT_TODAY = dt.date(2024, 12, 31)
TABLE_COMMENT = "Daily positive precipitation per station, one partition per day, kept 60 days"


def rain_rows(spark: SparkSession, sf_dir: str, first_shard: str = "2021") -> DataFrame:
    """Positive, known precipitation readings with a valid date and the station name."""
    daily = scan_shards(read_table(spark, sf_dir, "gsod_daily"), "shard", lo=first_shard)
    ints = [F.expr(f"try_cast({c} AS INT)") for c in ("year", "mo", "da")]
    date = F.try_make_timestamp_ntz(ints[0], ints[1], ints[2], F.lit(0), F.lit(0), F.lit(0)).cast("date")
    rows = daily.where((F.col("prcp") < PRCP_UNKNOWN) & (F.col("prcp") > 0)) \
                .select(date.alias("date"), "stn", "prcp").where(F.col("date").isNotNull())
    names = bounded_broadcast(read_table(spark, sf_dir, "gsod_stations")
                              .groupBy(F.col("usaf").alias("stn")).agg(F.min("name").alias("station_name")))
    return rows.join(names, "stn", "left").select("date", "station_name", "prcp")


def retained(df: DataFrame, today: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows whose day is younger than ``days`` relative to ``today``."""
    return df.where(F.datediff(F.lit(today), F.col("date")) < days)


def build_rain_table(spark: SparkSession, sf_dir: str, first_shard: str = "2021",
                     today: dt.date = DEFAULT_TODAY, name: str | None = None) -> DataFrame:
    """Write the retained rows as a table partitioned by date (replacing any earlier
    table of that name), then drop expired partitions, as every run does."""
    name = name or unique_name("rain_days")
    rows = retained(rain_rows(spark, sf_dir, first_shard), today)
    table = replace_table_as(spark, name, rows.repartition("date"), fresh_dir(spark, "rain_days"),
                             comment=TABLE_COMMENT, partition_cols=["date"])
    expire_partitions(spark, name, "date", today, RETENTION_DAYS)
    return spark.table(name).select("date", "station_name", "prcp")


def rain_days_partitioned_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the day-partitioned rain table from shards 2021 on and return its rows."""
    return build_rain_table(spark, sf_dir)


def station_rain_by_day(spark: SparkSession, sf_dir: str, station_name: str | None = None,
                        today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Daily mean precipitation and partition age for one station, newest first.

    Without a station name, the station with most retained rows is reported (ties by
    name)."""
    table = build_rain_table(spark, sf_dir, today=today)
    if station_name is None:
        top = table.where(F.col("station_name").isNotNull()).groupBy("station_name") \
                   .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "station_name").first()
        station_name = top["station_name"] if top else ""
    return (table.where(F.col("station_name") == station_name)
            .groupBy("date").agg(F.avg("prcp").alias("average"))
            .select("average", F.lit(station_name).alias("station_name"), "date",
                    F.lit(today).alias("today"), F.datediff(F.lit(today), F.col("date")).alias("partition_age"),
                    F.month("date").alias("month"))
            .orderBy(F.desc("date")))


def stations_on_rainiest_day(spark: SparkSession, sf_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """What each station measured on the retained day with most readings of rain (the earliest
    of several). Only that day's partition is read for it."""
    name = unique_name("rain_days")
    days = build_rain_table(spark, sf_dir, today=today, name=name).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    top = arg_max_row(days, "n", ["date"]).first()
    return (scan_partition(spark, name, "date", top["date"] if top else None).groupBy("date", "station_name")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.max("prcp").alias("max_prcp")))


# DuckDB SQL stating what the exact jobs of this module return; the tests compare with it.
RAIN_DAYS_PARTITIONED_LOAD_SQL = """
WITH d AS (
  SELECT make_date(TRY_CAST(year AS INTEGER), TRY_CAST(mo AS INTEGER), TRY_CAST(da AS INTEGER)) AS date, stn, prcp
  FROM gsod_daily WHERE shard >= '2021' AND prcp < 99.9 AND prcp > 0
    AND TRY_CAST(mo AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(da AS INTEGER) BETWEEN 1 AND 31
    AND TRY_CAST(year AS INTEGER) IS NOT NULL),
n AS (SELECT usaf, min(name) AS station_name FROM gsod_stations GROUP BY usaf)
SELECT d.date, n.station_name, d.prcp FROM d LEFT JOIN n ON d.stn = n.usaf
WHERE DATE '2024-12-31' - d.date < 60
"""

STATIONS_ON_RAINIEST_DAY_SQL = f"""
WITH r AS ({RAIN_DAYS_PARTITIONED_LOAD_SQL})
SELECT date, station_name, count(*) AS n_readings, max(prcp) AS max_prcp FROM r
WHERE date = (SELECT date FROM r GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) GROUP BY 1, 2
"""
