"""Small reports over raw inputs: requests per protocol, company records per industry,
station names that stand for several stations, and a profile of the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import materialize
from tidewater.session import fresh_dir
from tidewater.sources.files import write_csv
from tidewater.sources.tables import read_table, read_text


def protocol_requests(lines: DataFrame, column: str = "line") -> DataFrame:
    """Raw access-log lines counted per protocol: the last word of the quoted request, in
    upper case; lines without one count under NULL."""
    request = F.rtrim(F.regexp_extract(column, '(?s)"(.*)"', 1))
    last = F.upper(F.substring_index(request, " ", -1))
    return (lines.groupBy(F.when(last.startswith("HTTP/"), last).alias("protocol"))
            .agg(F.count(F.lit(1)).alias("n_requests")))


def protocol_requests_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The same for log files, plain or gzip-compressed."""
    return protocol_requests(read_text(spark, path, None), "value")


def requests_by_protocol(spark: SparkSession, folder: str, name: str = "requests_by_protocol") -> DataFrame:
    """Requests per protocol of the stored access log.

    Each run also writes its counts as CSV and points the catalog table ``name`` at them, in
    place of those of an earlier run; files that someone is still reading stay."""
    counts = materialize(protocol_requests(read_table(spark, folder, "access_log")))
    out = fresh_dir(spark, "requests-by-protocol")
    write_csv(counts, out)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (protocol STRING, n_requests BIGINT) USING csv OPTIONS (header true) LOCATION '{out}'")
    return counts


def industry_company_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry, the most years from founding to joining the list and the highest
    valuation in billions; unreadable dates and amounts count as missing."""
    joined = F.when(F.col("Date_Joined").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                    F.year(F.try_to_timestamp("Date_Joined", F.lit("yyyy-MM-dd"))))
    amount = F.trim(F.regexp_replace("Valuation", "[$B]", ""))
    return read_table(spark, folder, "companies").groupBy(F.col("Industry").alias("industry")).agg(
        F.max(joined.cast("long") - F.col("Year_Founded")).alias("max_years"),
        F.max(F.when(amount.rlike("^[0-9]+$"), amount.try_cast("long"))).alias("max_valuation_billions"))


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that share their exact name with another id, with the trips of each."""
    stations = read_table(spark, folder, "bike_stations").select("name", "station_id").distinct()
    shared = stations.groupBy("name").agg(F.count("station_id").alias("n_ids")).where("n_ids > 1")
    trips = read_table(spark, folder, "bike_trips")
    starts = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("n_starts"))
    ends = trips.groupBy(F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("n_ends"))
    return (stations.join(shared, "name").join(starts, "station_id", "left").join(ends, "station_id", "left")
            .select("name", "station_id", "n_ids", F.coalesce("n_starts", F.lit(0)).alias("n_starts"),
                    F.coalesce("n_ends", F.lit(0)).alias("n_ends")))


def employee_describe_all(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the raw employee table: values, distinct values, and for texts the
    most frequent one (the smallest of equals) with its number of rows."""
    raw = read_table(spark, folder, "employees")
    texts = [c for c, kind in raw.dtypes if kind == "string"]
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in raw.columns])).alias("c"))
    counts = cells.groupBy("c.column", "c.value").agg(F.count(F.lit(1)).alias("rows")).where("value is not null")
    found = counts.groupBy("column").agg(
        F.sum("rows").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("rows")).alias("least"), "value")).alias("top"))
    names = spark.createDataFrame([(c, c in texts) for c in raw.columns], "column string, is_text boolean")
    return names.join(found, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.when(F.col("is_text"), F.col("top.value")).alias("top"), F.when(F.col("is_text"), -F.col("top.least")).alias("freq"))


REQUESTS_BY_PROTOCOL_SQL = """
WITH words AS (SELECT upper(regexp_extract(rtrim(regexp_extract(line, '"(.*)"', 1, 's'), ' '), '[^ ]*$')) AS w FROM access_log)
SELECT CASE WHEN w LIKE 'HTTP/%' THEN w END AS protocol, count(*) AS n_requests FROM words GROUP BY 1
"""

INDUSTRY_COMPANY_MAXIMA_SQL = """
SELECT Industry AS industry, max(year(TRY_CAST(Date_Joined AS DATE)) - Year_Founded) AS max_years,
  max(CASE WHEN regexp_full_match(trim(regexp_replace(Valuation, '[$B]', '', 'g')), '[0-9]+')
      THEN CAST(trim(regexp_replace(Valuation, '[$B]', '', 'g')) AS BIGINT) END) AS max_valuation_billions
FROM companies GROUP BY 1
"""

STATION_NAME_CONFLICTS_SQL = """
WITH s AS (SELECT name, station_id, count(*) OVER (PARTITION BY name) AS n_ids FROM bike_stations WHERE name IS NOT NULL)
SELECT name, station_id, n_ids,
  (SELECT count(*) FROM bike_trips WHERE start_station_id = station_id) AS n_starts,
  (SELECT count(*) FROM bike_trips WHERE end_station_id = station_id) AS n_ends
FROM s WHERE n_ids > 1
"""
