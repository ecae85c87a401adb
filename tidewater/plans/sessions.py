"""Web-analytics sessions: flattening nested hits and products, daily visitor
counts, and a purchase-propensity model trained on one shard range and used to rank
countries and visitors in a later one.

Sessions are nested (struct columns and an array of hits, each with an array of
products); the jobs read only the nested fields they use, so the Parquet scan
prunes the rest, and they work on arrays with higher-order functions where a row
per hit is not needed.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import models as M
from tidewater.operators.evaluation import log_loss_col, metric_cols, roc_auc
from tidewater.operators.joins import attach_group_stats, materialize
from tidewater.operators.ranking import global_row_number
from tidewater.operators.sampling import assign_parts
from tidewater.session import shared_root
from tidewater.sources.tables import content_key, read_table, scan_shards

TRAIN_RANGE = ("20160801", "20170631")
SCORE_RANGE = ("20170701", "20170801")
SEED = 42


def sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "web_sessions")


def purchase_features(df: DataFrame) -> DataFrame:
    """One row per session: purchase label, operating system, mobile flag, country
    and page views, with NULLs filled as empty text or 0."""
    return df.select(
        "fullVisitorId",
        F.when(F.col("totals.transactions").isNull(), 0).otherwise(1).alias("label"),
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).cast("bigint").alias("pageviews"))


def purchase_training_set(spark: SparkSession, sf_dir: str, lo: str = TRAIN_RANGE[0],
                          hi: str = TRAIN_RANGE[1]) -> DataFrame:
    """Labelled feature rows of the sessions whose shard date lies in [lo, hi]."""
    return purchase_features(scan_shards(sessions(spark, sf_dir), "date", lo, hi))


def purchase_pipeline() -> Pipeline:
    """Categorical os, mobile flag and country one-hot encoded (unseen levels kept in
    an extra slot), page views as is, binary logistic regression."""
    idx = StringIndexer(inputCols=["os_level", "mobile_text", "country_level"], outputCols=["os_i", "mob_i", "country_i"],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=["os_i", "mob_i", "country_i"], outputCols=["os_v", "mob_v", "country_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["os_v", "mob_v", "country_v", "pageviews_d"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=200)
    return Pipeline(stages=[idx, enc, vec, lr])


def _level(c) -> F.Column:
    """A categorical value as an encoder level; empty and missing values get a name."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("(none)")).otherwise(c)


def _model_input(df: DataFrame) -> DataFrame:
    return df.withColumn("mobile_text", _level(F.col("is_mobile").cast("string"))) \
             .withColumn("os_level", _level(F.col("os"))).withColumn("country_level", _level(F.col("country"))) \
             .withColumn("pageviews_d", F.col("pageviews").cast("double")) \
             .withColumn("label_d", F.col("label").cast("double"))


MODEL_NAME = "purchase_model"


def model_registry(spark: SparkSession, sf_dir: str) -> str:
    """The registry of saved purchase-model versions for one training set."""
    key = content_key(purchase_training_set(spark, sf_dir))
    return f"{shared_root(spark)}/tidewater/registry/models-{key}"


def train_purchase_model(spark: SparkSession, sf_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on nine tenths of the training sessions (a seeded hash split) and save the
    model under its name; returns the model and the held-out tenth."""
    keyed = _model_input(purchase_training_set(spark, sf_dir))
    keyed = keyed.withColumn("__key", F.concat_ws("|", "fullVisitorId", "os", "country", "pageviews",
                                                  "label", F.col("mobile_text")))
    parted = assign_parts(keyed, None, ["__key"], [("holdout", 0.1)], "train", SEED).drop("__key")
    train, _ = M.persist_sized(parted.where(F.col("part") == "train"))
    model = purchase_pipeline().fit(train)
    train.unpersist()
    path = f"{shared_root(spark)}/tidewater/models/{MODEL_NAME}/{uuid.uuid4().hex}"
    model.save(path)
    M.register_model(spark, model_registry(spark, sf_dir), MODEL_NAME, path)
    return model, parted.where(F.col("part") == "holdout")


def load_purchase_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The latest saved purchase model, trained first when none is saved yet."""
    path = M.latest_model_path(spark, model_registry(spark, sf_dir), MODEL_NAME)
    if path is None:
        return train_purchase_model(spark, sf_dir)[0]
    return PipelineModel.load(path)


def purchase_model_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ranking AUC on the held-out tenth."""
    model, holdout = train_purchase_model(spark, sf_dir)
    scored = M.with_probability(model.transform(holdout)).withColumn("y", F.col("label").cast("int"))
    m = scored.agg(F.count_if((F.col("y") == 1) & (F.col("predicted_label") == 1)).alias("tp"),
                   F.count_if((F.col("y") == 0) & (F.col("predicted_label") == 1)).alias("fp"),
                   F.count_if((F.col("y") == 0) & (F.col("predicted_label") == 0)).alias("tn"),
                   F.count_if((F.col("y") == 1) & (F.col("predicted_label") == 0)).alias("fn"),
                   log_loss_col("y", "prob").alias("log_loss")).select("*", *metric_cols())
    auc = roc_auc(scored, "y", "prob")
    return attach_group_stats(m, auc, []).select(
        "precision", "recall", "accuracy", F.col("f1").alias("f1_score"), "log_loss", "roc_auc")


def scored_sessions(spark: SparkSession, sf_dir: str, lo: str = SCORE_RANGE[0], hi: str = SCORE_RANGE[1]) -> DataFrame:
    """Sessions of the scoring range with their predicted purchase label."""
    model = load_purchase_model(spark, sf_dir)
    feats = _model_input(purchase_features(scan_shards(sessions(spark, sf_dir), "date", lo, hi)))
    return M.with_probability(model.transform(feats))


def predicted_purchases_by_country(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k countries with most predicted purchases in the scoring range."""
    s = scored_sessions(spark, sf_dir)
    return (s.groupBy("country").agg(F.sum("predicted_label").cast("bigint").alias("total_predicted_purchases"))
            .orderBy(F.desc("total_predicted_purchases"), "country").limit(k))


def predicted_purchases_by_visitor(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k visitors with most predicted purchases in the scoring range."""
    s = scored_sessions(spark, sf_dir)
    return (s.groupBy("fullVisitorId").agg(F.sum("predicted_label").cast("bigint").alias("total_predicted_purchases"))
            .orderBy(F.desc("total_predicted_purchases"), "fullVisitorId").limit(k))


def purchase_score_lift(spark: SparkSession, sf_dir: str, groups: int = 10) -> DataFrame:
    """Actual purchases in each tenth of the scored sessions, highest probability first.

    Group sizes differ by at most one, larger groups first; ``lift`` is a group's purchase
    rate over that of all scored sessions, NULL when nothing was bought at all.
    """
    scored = scored_sessions(spark, sf_dir).select((-F.col("prob")).alias("order"), "prob", "label")
    # Many sessions share one probability: an id of their own spreads them over partitions.
    scored = materialize(scored.withColumn("tie", F.monotonically_increasing_id()))
    n, bought = scored.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    size, larger = divmod(n, groups)
    place = F.col("i") - 1
    ranked = global_row_number(scored, ["order", "tie"]).withColumn("decile", F.when(
        place < larger * (size + 1), F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - larger * (size + 1)) / max(size, 1))).cast("int") + 1)
    found = ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("label").cast("bigint").alias("n_purchases"),
        F.min("prob").alias("min_probability"), F.max("prob").alias("max_probability"))
    rate = F.col("n_purchases") / F.col("n_sessions")
    return found.withColumn("lift", rate / F.lit(bought / n) if bought else F.lit(None).cast("double"))


def session_hits_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per hit with its page; empty or NULL hit arrays give no rows."""
    s = sessions(spark, sf_dir).select("fullVisitorId", "visitId", "date", F.explode("hits").alias("h"))
    return s.select("fullVisitorId", "visitId", "date", F.col("h.hitNumber").alias("hitNumber"),
                    F.col("h.type").alias("type"), F.col("h.page.pagePath").alias("pagePath"),
                    F.col("h.page.pageTitle").alias("pageTitle"))


def visitor_day_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per visitor and day: every product name and page title met, repeats kept.

    Each session's names are gathered with array functions (no row per hit), then
    the arrays of a visitor's day are concatenated and sorted, so the result does not
    depend on the order rows arrive in."""
    s = sessions(spark, sf_dir).where(F.size("hits") > 0)
    products = F.flatten(F.transform("hits", lambda h: F.filter(
        F.transform(F.coalesce(h["product"], F.array()), lambda p: p["v2ProductName"]), lambda x: x.isNotNull())))
    pages = F.filter(F.transform("hits", lambda h: h["page"]["pageTitle"]), lambda x: x.isNotNull())
    per = s.select("fullVisitorId", "date", products.alias("p"), pages.alias("t"))
    out = per.groupBy("fullVisitorId", "date").agg(
        F.array_sort(F.flatten(F.collect_list("p"))).alias("products"),
        F.array_sort(F.flatten(F.collect_list("t"))).alias("pages"))
    return out.select("fullVisitorId", "date", "products", F.size("products").cast("bigint").alias("n_products"),
                      "pages", F.size("pages").cast("bigint").alias("n_pages"))


def product_purchase_lines(spark: SparkSession, sf_dir: str, title: str = "Checkout Confirmation") -> DataFrame:
    """Hit × product rows of the confirmation page, or with a quantity, through two
    nested levels. Sessions without such a hit are dropped by an ``exists`` test on
    the nested arrays before anything is exploded."""
    wanted = F.exists("hits", lambda h: (F.size(h["product"]) > 0) & (
        (h["page"]["pageTitle"] == title) | F.exists(h["product"], lambda p: p["productQuantity"].isNotNull())))
    s = sessions(spark, sf_dir).where(wanted).select("fullVisitorId", "visitId", F.explode("hits").alias("h"))
    p = s.select("fullVisitorId", "visitId", F.col("h.hitNumber").alias("hitNumber"),
                 F.col("h.page.pageTitle").alias("pageTitle"), F.explode("h.product").alias("p"))
    return p.where((F.col("pageTitle") == title) | F.col("p.productQuantity").isNotNull()).select(
        "fullVisitorId", "visitId", "hitNumber", F.col("p.v2ProductName").alias("v2ProductName"),
        (F.col("p.productPrice") / 1_000_000).alias("price"), F.col("p.productQuantity").alias("productQuantity"))


def daily_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct sessions and visitors and all rows per shard date."""
    s = sessions(spark, sf_dir)
    return s.groupBy("date").agg(F.count_distinct("fullVisitorId", "visitId").alias("n_sessions"),
                                 F.count_distinct("fullVisitorId").alias("n_visitors"),
                                 F.count(F.lit(1)).alias("n_rows"))


# DuckDB SQL stating what the exact jobs of this module return; the tests compare with it.
PURCHASE_TRAINING_SET_SQL = """
SELECT fullVisitorId, CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END AS label,
  coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
  coalesce(geoNetwork.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews
FROM web_sessions WHERE date >= '20160801' AND date <= '20170631'
"""

SESSION_HITS_FLAT_SQL = """
SELECT fullVisitorId, visitId, date, h.hitNumber, h.type, h.page.pagePath, h.page.pageTitle
FROM (SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM web_sessions)
"""

VISITOR_DAY_PRODUCTS_SQL = """
WITH h AS (SELECT fullVisitorId, date, unnest(hits) AS h FROM web_sessions),
p AS (SELECT fullVisitorId, date, h.page.pageTitle AS t,
        list_filter(list_transform(coalesce(h.product, []), lambda x: x.v2ProductName), lambda x: x IS NOT NULL) AS names
      FROM h)
SELECT fullVisitorId, date, list_sort(flatten(list(names))) AS products,
  CAST(len(flatten(list(names))) AS BIGINT) AS n_products,
  list_sort(coalesce(list(t) FILTER (WHERE t IS NOT NULL), [])) AS pages,
  count(t) AS n_pages
FROM p GROUP BY fullVisitorId, date
"""

PRODUCT_PURCHASE_LINES_SQL = """
WITH h AS (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM web_sessions),
p AS (SELECT fullVisitorId, visitId, h.hitNumber AS hitNumber, h.page.pageTitle AS pageTitle,
        unnest(h.product) AS p FROM h)
SELECT fullVisitorId, visitId, hitNumber, p.v2ProductName, p.productPrice / 1000000 AS price,
  p.productQuantity
FROM p WHERE pageTitle = 'Checkout Confirmation' OR p.productQuantity IS NOT NULL
"""

DAILY_VISITORS_SQL = """
SELECT date, count(DISTINCT (fullVisitorId, visitId)) AS n_sessions, count(DISTINCT fullVisitorId) AS n_visitors,
  count(*) AS n_rows FROM web_sessions GROUP BY date
"""
