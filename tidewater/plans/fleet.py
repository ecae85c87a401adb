"""Running the bike fleet: where vans moved bikes, and how many rentals to expect."""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_group_stats, materialize
from tidewater.plans.bikes import CITY_STATION
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """How often a bike's next trip began at another station than its last one ended, per
    pair of stations, and how many bikes that were. Repeated trips count once."""
    columns = ["bikeid", "starttime", "stoptime", "start_station_id", "end_station_id"]
    trips = read_table(spark, folder, "bike_trips").select(*columns).distinct()
    following = F.lead("start_station_id").over(Window.partitionBy("bikeid").orderBy(*columns[1:]))
    moves = trips.select("bikeid", F.col("end_station_id").alias("from_station_id"), following.alias("to_station_id")).where("from_station_id <> to_station_id")
    per_bike = moves.groupBy("from_station_id", "to_station_id", "bikeid").agg(F.count(F.lit(1)).alias("n"))
    return per_bike.groupBy("from_station_id", "to_station_id").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_bikes"))


WEATHER = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "AWND"]


def _days(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> tuple[DataFrame, list[str]]:
    """Every calendar day with its rentals and what a forecast may know: the weekday, the
    season, and that day's weather, each element with a flag for a missing reading."""
    trips = read_table(spark, folder, "bike_trips").where((F.col("starttime") >= F.lit(first)) & (F.col("starttime") < F.lit(last + dt.timedelta(1))))
    rentals = trips.groupBy(F.to_date("starttime").alias("date")).agg(F.count(F.lit(1)).alias("rentals"))
    weather = read_table(spark, folder, "weather_daily").where((F.col("id") == CITY_STATION) & F.col("element").isin(WEATHER) & F.col("qflag").isNull())
    weather = weather.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("date").pivot("element", WEATHER).agg(F.avg("value"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    days = days.join(rentals, "date", "left").join(weather, "date", "left").na.fill(0, ["rentals"])
    turn = F.dayofyear("date") * (2 * math.pi / 365.25)
    known = {f"weekday{d}": (F.dayofweek("date") == d).cast("double") for d in range(2, 8)}
    known |= {f"{name}{k}": wave(turn * k) for k in (1, 2) for name, wave in (("sin", F.sin), ("cos", F.cos))}
    for element in WEATHER:
        value = F.signum(element) * F.log1p(F.abs(element)) if element in ("PRCP", "SNOW", "SNWD") else F.col(element)
        known |= {f"{element}_": value.cast("double"), f"{element}_missing": F.col(element).isNull().cast("double")}
    return days.withColumns(known), list(known)


def daily_rental_forecast(spark: SparkSession, folder: str, learn: int = 2015, year: int = 2016) -> DataFrame:
    """Rentals of each day of ``year`` beside their forecast, a ridge regression on the
    calendar and the day's weather that only saw the rentals of ``learn``.

    Missing readings count as the mean of the learning year. The mean absolute errors of the
    forecast and of the learning year's mean are logged.
    """
    days, known = _days(spark, folder, dt.date(learn, 1, 1), dt.date(year, 12, 31))
    past = F.year("date") == learn
    means = days.where(past).agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"mean_{c}") for c in known], F.avg("rentals").alias("usual"))
    filled = attach_group_stats(days, means, []).withColumns({c: F.coalesce(c, f"mean_{c}") for c in known})
    rows = materialize(VectorAssembler(inputCols=known, outputCol="features").transform(filled).select("date", "rentals", "usual", "features"))
    model = LinearRegression(featuresCol="features", labelCol="rentals", predictionCol="forecast", regParam=0.1, elasticNetParam=0.0).fit(rows.where(past))
    out = materialize(model.transform(rows.where(F.year("date") == year)).withColumn("forecast", F.greatest("forecast", F.lit(0.0))))
    errors = out.agg(F.avg(F.abs(F.col("forecast") - F.col("rentals"))), F.avg(F.abs(F.col("usual") - F.col("rentals")))).first()
    log.warning("mean absolute error of daily rentals: forecast %.1f, mean of %d %.1f", errors[0], learn, errors[1])
    return out.select("date", "rentals", "forecast")


BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM bike_trips),
n AS (SELECT *, lead(start_station_id) OVER (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST,
    start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS next FROM t)
SELECT end_station_id AS from_station_id, next AS to_station_id, count(*) AS n_moves, count(DISTINCT bikeid) AS n_bikes
FROM n WHERE end_station_id <> next GROUP BY 1, 2
"""
