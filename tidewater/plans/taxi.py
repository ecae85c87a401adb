"""Taxi trip loads and their post-load checks.

The load binds input columns to the operator's declared schema by position,
creates the trips table if absent, appends the rows that fit and quarantines the
rows that do not, with their raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from tidewater.operators.cleaning import membership_flag
from tidewater.operators.joins import attach_group_stats, enrich_lookup, materialize
from tidewater.operators.profiling import table_info
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table
from tidewater.sources.warehouse import (append_rows, bind_typed, ensure_table, replace_table_as,
                                         unique_name)

# The operator's declared load schema of a trips table, in column order.
_S, _T, _I, _D = StringType(), TimestampNTZType(), IntegerType(), DoubleType()
TRIPS_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("vendor_id", _S), ("pickup_datetime", _T), ("dropoff_datetime", _T), ("passenger_count", _I),
    ("trip_distance", _D), ("rate_code", _S), ("store_and_fwd_flag", _S), ("payment_type", _S),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
    ("imp_surcharge", _D), ("total_amount", _D), ("pickup_location_id", _S), ("dropoff_location_id", _S)]])
# Ways of payment by their codes in the trip records.
PAYMENT_NAMES = {"1": "credit card", "2": "cash", "3": "no charge", "4": "dispute"}


def load_trips(spark: SparkSession, source: DataFrame, table: str, location: str,
               quarantine_location: str) -> tuple[DataFrame, DataFrame]:
    """Create the trips table if absent, append the rows of ``source`` that fit the
    declared types, and write the rest to a quarantine folder. Returns the table and
    the quarantined rows."""
    ensure_table(spark, table, TRIPS_SCHEMA, location)
    good, bad = bind_typed(source, TRIPS_SCHEMA)
    append_rows(good, table)
    bad.write.mode("append").parquet(quarantine_location)
    return spark.table(table), spark.read.parquet(quarantine_location)


def load_taxi_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One load of the trip records into a new, empty trips table; returns the table."""
    root = fresh_dir(spark, "load_taxi_trips")
    source = read_table(spark, sf_dir, "taxi_trips")
    table, _ = load_trips(spark, source, unique_name("trips"), f"{root}/trips", f"{root}/quarantine")
    return table


def taxi_integrity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct pickup zones, distance range and counts of zero distances and
    negative fares, in one aggregate."""
    t = read_table(spark, sf_dir, "taxi_trips")
    return t.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("pickup_location_id").alias("n_pickup_locations"),
                 F.max("trip_distance").alias("max_distance"), F.min("trip_distance").alias("min_distance"),
                 F.count_if(F.col("trip_distance") == 0).alias("n_zero_distance"),
                 F.count_if(F.col("fare_amount") < 0).alias("n_negative_fare"))


def taxi_payment_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips per payment type as stored."""
    t = read_table(spark, sf_dir, "taxi_trips")
    return t.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n_trips"))


def taxi_tips(spark: SparkSession, sf_dir: str, busy_share: float = 0.01, names: dict[str, str] = PAYMENT_NAMES) -> DataFrame:
    """Trips, fares and tips as a share of the fares, per way of payment and by whether the
    trip began in a busy zone: one with ``busy_share`` of all trips or more. Codes without a
    name count together as "other"."""
    zones = materialize(read_table(spark, sf_dir, "taxi_trips").groupBy("payment_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fares"), F.sum("tip_amount").alias("tips")))
    per_zone = zones.groupBy("pickup_location_id").agg(F.sum("n").alias("zone_n"))
    busy = attach_group_stats(per_zone, zones.agg(F.sum("n").alias("all_n")), []).where(F.col("zone_n") >= busy_share * F.col("all_n"))
    named = enrich_lookup(zones, spark.createDataFrame(list(names.items()), "payment_type string, payment string"), "payment_type", "payment", "other")
    flagged = membership_flag(named, busy, ["pickup_location_id"], "busy_zone", 1, 0)
    return flagged.groupBy("payment", "busy_zone").agg(
        F.sum("n").alias("n_trips"), F.sum("fares").alias("fares"), F.try_divide(F.sum("tips"), F.sum("fares")).alias("tip_share"))


def taxi_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The columns of the trip records as delivered: type and filled rows of each."""
    return table_info(read_table(spark, sf_dir, "taxi_trips"))


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Trips, fare and amount totals and mean distance per pickup month and vendor."""
    return trips.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
                         "vendor_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("total_fare"),
        F.sum("total_amount").alias("total_amount"), F.avg("trip_distance").alias("mean_distance"))


def taxi_monthly_revenue(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """The monthly summary written as a table by create-as-select, replacing any
    earlier table of that name."""
    trips = read_table(spark, sf_dir, "taxi_trips")
    name = table or unique_name("taxi_monthly_revenue")
    return replace_table_as(spark, name, monthly_revenue(trips), fresh_dir(spark, "taxi_monthly_revenue"),
                            comment="Trips and fare totals per pickup month and vendor")


# DuckDB SQL stating what the exact jobs of this module return; the tests compare with it.
LOAD_TAXI_TRIPS_SQL = "SELECT * FROM taxi_trips"

TAXI_INTEGRITY_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT pickup_location_id) AS n_pickup_locations,
  max(trip_distance) AS max_distance, min(trip_distance) AS min_distance,
  count(*) FILTER (WHERE trip_distance = 0) AS n_zero_distance,
  count(*) FILTER (WHERE fare_amount < 0) AS n_negative_fare
FROM taxi_trips
"""

TAXI_PAYMENT_TYPE_COUNTS_SQL = "SELECT payment_type, count(*) AS n_trips FROM taxi_trips GROUP BY payment_type"

TAXI_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
  vendor_id, count(*) AS n_trips, sum(fare_amount) AS total_fare, sum(total_amount) AS total_amount,
  avg(trip_distance) AS mean_distance
FROM taxi_trips GROUP BY 1, 2, 3
"""

TAXI_TIPS_SQL = """
WITH busy AS (SELECT pickup_location_id AS zone FROM taxi_trips GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM taxi_trips)),
t AS (SELECT *, CASE payment_type WHEN '1' THEN 'credit card' WHEN '2' THEN 'cash' WHEN '3' THEN 'no charge'
    WHEN '4' THEN 'dispute' ELSE 'other' END AS payment,
    CASE WHEN EXISTS (SELECT 1 FROM busy WHERE zone IS NOT DISTINCT FROM pickup_location_id) THEN 1 ELSE 0 END AS busy_zone FROM taxi_trips)
SELECT payment, busy_zone, count(*) AS n_trips, sum(fare_amount) AS fares,
  CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_share
FROM t GROUP BY 1, 2
"""
