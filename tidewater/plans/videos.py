"""Short-video moderation data: missing values, class shares, engagement rates, a
Welch t-test, outlier capping, correlations, and a verification-status classifier
trained on a class-balanced (upsampled) training part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import safe_ratio
from tidewater.operators import models as M
from tidewater.operators.cleaning import cap_upper_fences
from tidewater.operators.inference import welch_ttest
from tidewater.operators.profiling import corr_matrix, null_counts
from tidewater.operators.evaluation import binary_metrics, classification_report
from tidewater.operators.joins import attach_group_stats, join_null_safe, materialize
from tidewater.operators.quantiles import group_quantiles
from tidewater.operators.sampling import sample_per_group, assign_parts, rank_within_class, upsample_minority
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

COUNTS = ["video_view_count", "video_like_count", "video_share_count", "video_download_count",
          "video_comment_count"]
CAPPED = ["video_like_count", "video_comment_count"]
SEED = 42


def videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "video_claims")


def complete_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with no NULL in any column."""
    return videos(spark, sf_dir).na.drop(how="any")


def video_review_sample(spark: SparkSession, sf_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Videos for a check by hand: ``n`` drawn at random from each pair of claim and ban
    status, with the weight that projects findings to all videos."""
    groups = ["claim_status", "author_ban_status"]
    videos = read_table(spark, sf_dir, "video_claims").select("row_num", *groups, "video_transcription_text")
    return sample_per_group(videos, n, groups, ["row_num"], seed)


def video_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs per column and the row count, from one aggregate unpivoted to rows."""
    return null_counts(videos(spark, sf_dir))


def verified_status_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and share of all rows per verification status (NULL as its own value)."""
    v = videos(spark, sf_dir)
    counts = v.groupBy("verified_status").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    return attach_group_stats(counts, total, []).select(
        "verified_status", "n", (F.col("n") / F.col("__total")).alias("share"))


def transcript_length_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean transcript length in code points per claim and verification status."""
    v = videos(spark, sf_dir).where(F.col("claim_status").isNotNull()
                                    & F.col("video_transcription_text").isNotNull())
    return v.groupBy("claim_status", "verified_status").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.char_length("video_transcription_text")).alias("mean_length"))


RATES = {"likes_per_view": "video_like_count", "comments_per_view": "video_comment_count",
         "shares_per_view": "video_share_count"}


def engagement_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per claim and ban status: rows, and mean and median of per-view rates (NULL
    when a count is missing or views are 0)."""
    v = videos(spark, sf_dir).where(F.col("claim_status").isNotNull())
    rated = v.select("claim_status", "author_ban_status",
                     *[safe_ratio(c, "video_view_count").alias(r) for r, c in RATES.items()])
    keys = ["claim_status", "author_ban_status"]
    out = rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.avg(r).alias(f"{r}_mean") for r in RATES])
    for r in RATES:
        med = group_quantiles(rated, keys, r, [0.5], [f"{r}_median"]).drop("n")
        out = join_null_safe(out, med, keys, "left")
    cols = [x for r in RATES for x in (f"{r}_mean", f"{r}_median")]
    return out.select(*keys, "n", *cols)


def verified_views_ttest(spark: SparkSession, sf_dir: str, a: str = "verified", b: str = "not verified") -> DataFrame:
    """Welch's two-sample t-test of view counts between two verification statuses,
    over rows with no NULL."""
    return welch_ttest(complete_videos(spark, sf_dir), "video_view_count", "verified_status", a, b)


def capped_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete rows with like and comment counts capped at their upper fences."""
    v = complete_videos(spark, sf_dir)
    return cap_upper_fences(v, CAPPED).select("row_num", *COUNTS)


def engagement_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of duration and the five counts, each over
    the rows where both are present; NULL with under two rows or a constant side."""
    return corr_matrix(videos(spark, sf_dir), ["video_duration_sec"] + COUNTS)


def claim_upsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete rows with every minority verification class drawn with replacement up
    to the majority size; ``copy_id`` tells repeated copies apart."""
    return upsample_minority(complete_videos(spark, sf_dir), "verified_status", ["row_num"], SEED)


def _levels(df: DataFrame, col: str) -> list[str]:
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def verified_upsampled_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logistic model of verification status: complete rows, capped counts, text
    length; a 75/25 split, minority upsampled inside the training part only; one-hot
    claim and ban status (first level dropped); L2 with C = 1; per-class test report."""
    v = cap_upper_fences(complete_videos(spark, sf_dir), CAPPED) \
        .withColumn("text_length", F.char_length("video_transcription_text")).drop("video_like_count")
    v = materialize(assign_parts(v, None, ["row_num"], [("test", 0.25)], "train", SEED))
    classes = _levels(v, "verified_status")
    positive = classes[-1]
    dummies = []
    for col in ("claim_status", "author_ban_status"):
        for lv in _levels(v, col)[1:]:
            name = f"{col}_{lv}".replace(" ", "_")
            v = v.withColumn(name, (F.col(col) == F.lit(lv)).cast("int"))
            dummies.append(name)
    v = v.withColumn("y", (F.col("verified_status") == F.lit(positive)).cast("int"))
    feats = ["video_duration_sec", "video_view_count", "video_share_count", "video_download_count",
             "video_comment_count", "text_length"] + dummies
    train = upsample_minority(v.where(F.col("part") == "train"), "verified_status", ["row_num"], SEED)
    data, n = M.persist_sized(M.assemble(train, feats, "y"))
    model = M.make_estimator(M.Candidate("logistic", {"C": 1.0}), n_rows=n).fit(data)
    test = M.assemble(v.where(F.col("part") == "test"), feats, "y", keep=["verified_status"])
    pred = M.with_probability(model.transform(test)).withColumn(
        "pred_status", F.when(F.col("predicted_label") == 1, F.lit(positive)).otherwise(F.lit(classes[0])))
    report = classification_report(pred, "verified_status", "pred_status", classes)
    out = materialize(report.where(F.col("class").isin(classes)))
    data.unpersist()
    return out


def claim_status_classifier(spark: SparkSession, sf_dir: str, report_path: str | None = None) -> DataFrame:
    """Claim probability of every video, learnt from those labelled claim or opinion.

    Videos that lack anything but their status are left out. A quarter of the labelled
    ones, rounded up, is held out as part 'test'; videos without a status are part 'new'.
    Accuracy, precision, recall and F1 on the test part are written as one JSON row to
    ``report_path``, or to a new folder under the session's shared one.
    """
    v = videos(spark, sf_dir)
    v = v.na.drop(subset=[c for c in v.columns if c != "claim_status"])
    labelled = F.coalesce(F.col("claim_status").isin("claim", "opinion"), F.lit(False))
    ranked = rank_within_class(v.withColumn("labelled", labelled), "labelled", ["row_num"], SEED)
    # Counts have long right tails, so the model reads their logarithms.
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in COUNTS]
    v = materialize(ranked.select(
        "row_num", *logs, "video_duration_sec", F.char_length("video_transcription_text").alias("text_length"),
        (F.col("verified_status") == "verified").cast("int").alias("verified"),
        (F.col("author_ban_status") == "active").cast("int").alias("active"),
        F.coalesce(F.col("claim_status") == "claim", F.lit(False)).cast("int").alias("y"),
        F.when(~F.col("labelled"), "new").when(F.col("__rank") <= F.ceil(F.col("__class_n") / 4), "test")
        .otherwise("train").alias("part")))
    feats = [c for c in v.columns if c not in ("row_num", "y", "part")]
    data = M.assemble(v, feats, "y", keep=["row_num", "part"])
    train, n = M.persist_sized(data.where("part = 'train'"))
    model = M.make_estimator(M.Candidate("logistic", {"C": 1.0}), n_rows=n).fit(train)
    train.unpersist()
    scored = M.with_probability(model.transform(data))
    report = binary_metrics(scored.where("part = 'test'").withColumn("y", F.col("label").cast("int")), "y", "predicted_label")
    report.select("accuracy", "precision", "recall", "f1").write.json(report_path or fresh_dir(spark, "claim-status-report"))
    return scored.select("row_num", "part", F.col("prob").alias("claim_probability"),
                         F.when(F.col("predicted_label") == 1, "claim").otherwise("opinion").alias("predicted_status"))


# DuckDB SQL stating what the exact jobs of this module return; the tests compare with it.
VIDEO_NULL_COUNTS_SQL = """
SELECT "column", n_null, n_rows FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM video_claims) ON COLUMNS(*) INTO NAME "column" VALUE n_null),
  (SELECT count(*) AS n_rows FROM video_claims)
"""

VERIFIED_STATUS_SHARES_SQL = """
SELECT verified_status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM video_claims GROUP BY verified_status
"""

TRANSCRIPT_LENGTH_BY_STATUS_SQL = """
SELECT claim_status, verified_status, count(*) AS n, avg(length(video_transcription_text)) AS mean_length
FROM video_claims WHERE claim_status IS NOT NULL AND video_transcription_text IS NOT NULL
GROUP BY claim_status, verified_status
"""

ENGAGEMENT_SUMMARY_SQL = """
WITH r AS (
  SELECT claim_status, author_ban_status,
    CASE WHEN video_view_count <> 0 THEN video_like_count / video_view_count END AS lpv,
    CASE WHEN video_view_count <> 0 THEN video_comment_count / video_view_count END AS cpv,
    CASE WHEN video_view_count <> 0 THEN video_share_count / video_view_count END AS spv
  FROM video_claims WHERE claim_status IS NOT NULL)
SELECT claim_status, author_ban_status, count(*) AS n,
  avg(lpv) AS likes_per_view_mean, median(lpv) AS likes_per_view_median,
  avg(cpv) AS comments_per_view_mean, median(cpv) AS comments_per_view_median,
  avg(spv) AS shares_per_view_mean, median(spv) AS shares_per_view_median
FROM r GROUP BY claim_status, author_ban_status
"""

CAPPED_ENGAGEMENT_SQL = """
WITH c AS (SELECT * FROM video_claims WHERE COLUMNS(*) IS NOT NULL),
f AS (SELECT quantile_cont(video_like_count, 0.75) + 1.5 * (quantile_cont(video_like_count, 0.75)
               - quantile_cont(video_like_count, 0.25)) AS ul,
             quantile_cont(video_comment_count, 0.75) + 1.5 * (quantile_cont(video_comment_count, 0.75)
               - quantile_cont(video_comment_count, 0.25)) AS uc FROM c)
SELECT row_num, video_view_count,
  CASE WHEN video_like_count > ul THEN ul ELSE video_like_count END AS video_like_count,
  video_share_count, video_download_count,
  CASE WHEN video_comment_count > uc THEN uc ELSE video_comment_count END AS video_comment_count
FROM c, f
"""
