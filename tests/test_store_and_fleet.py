import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.plans import fleet, sensors, store, videos
from tidewater.sources.warehouse import replace_table_as, unique_name


@pytest.mark.parametrize("module, job", [
    (store, "checkout_funnel"), (store, "first_touch_revenue"), (store, "best_sales_day_products"),
    (fleet, "bike_relocations"), (sensors, "lane_congestion_episodes")])
def test_job_matches_its_sql(spark, odd_dir, module, job):
    assert_same(getattr(module, job)(spark, odd_dir), odd_dir, getattr(module, f"{job.upper()}_SQL"))


def test_visitor_profiles_match_their_sql(spark, odd_dir):
    got = store.visitor_profiles(spark, odd_dir).select("*", "place.*").drop("place")
    assert_same(got, odd_dir, store.VISITOR_PROFILES_SQL)


def test_only_the_best_days_are_read(spark, sf001, tmp_path):
    visits = spark.read.parquet(f"{sf001}/web_sessions.parquet").where("date < '20160911'")
    table = replace_table_as(spark, unique_name("by_day"), visits, str(tmp_path / "t"), partition_cols=["date"])
    plan = store.products_of_best_days(table)._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower()


def test_forecast_does_not_see_its_year(spark, sf01, tmp_path):
    got = fleet.daily_rental_forecast(spark, sf01).toPandas().sort_values("date")
    trips = duck(sf01, "SELECT starttime::DATE AS date, count(*) AS n FROM bike_trips GROUP BY 1")
    assert len(got) == 366 and got.rentals.sum() == trips[trips.date.astype(str) >= "2016"].n.sum()
    usual = trips[trips.date.astype(str) < "2016"].n.sum() / 365
    assert (got.forecast >= 0).all() and np.isfinite(got.forecast).all()
    assert (got.forecast - got.rentals).abs().mean() <= 0.6 * (usual - got.rentals).abs().mean()
    spark.read.parquet(f"{sf01}/bike_trips.parquet").where("starttime < '2016-05-01'").write.parquet(str(tmp_path / "bike_trips.parquet"))
    spark.read.parquet(f"{sf01}/weather_daily.parquet").write.parquet(str(tmp_path / "weather_daily.parquet"))
    again = fleet.daily_rental_forecast(spark, str(tmp_path)).toPandas().sort_values("date")
    assert np.allclose(got.forecast, again.forecast) and again.rentals.sum() < got.rentals.sum()


def test_review_sample_is_exact_and_repeatable(spark, sf01, tmp_path):
    got = videos.video_review_sample(spark, sf01)
    groups = ["claim_status", "author_ban_status"]
    sizes = {tuple(r[:2]): r.n for r in spark.read.parquet(f"{sf01}/video_claims.parquet").groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {tuple(r[:2]): r.n for r in got.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert drawn == {g: min(50, n) for g, n in sizes.items()}
    assert got.agg(F.sum("weight")).first()[0] == pytest.approx(sum(sizes.values()))
    spark.read.parquet(f"{sf01}/video_claims.parquet").repartition(13).write.parquet(str(tmp_path / "video_claims.parquet"))
    again = videos.video_review_sample(spark, str(tmp_path))
    assert {r.row_num for r in again.collect()} == {r.row_num for r in got.collect()}
