"""Jobs over all analysis requests at once.

The activity is scanned once for every valid request (see ``request_cohorts``); all later
grouping carries ``exp_id`` as a key, so each request keeps its own cohort, linearisation means,
buckets and Holm families while sharing the scan and the shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.functions.metrics import default_metric_set
from splitlens.operators.cohort import request_cohorts, user_key
from splitlens.operators.inference import Analysis
from splitlens.operators.report import keyed_report
from splitlens.operators.units import prepare_units
from splitlens.plans import tables
from splitlens.sources.scratch import write_once
from splitlens.spec import valid_requests, validate_requests

REQUEST_LABELS = ["exp_id", "exp_os", "exp_toggle", "exp_name", "start_date", "end_date", "test_params"]
# Whole activity rows that a task compares with each other.
ROWS_EACH = 250_000


def validate_experiment_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with a validity verdict and the first failed rule."""
    return validate_requests(tables.experiments(spark, data_dir))


def scan_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table with its declared columns and types; fails on a missing or mistyped one."""
    return tables.activity(spark, data_dir)


def _cohorts(spark, data_dir, exp_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    exps = tables.experiments(spark, data_dir)
    if exp_ids is not None:
        exps = exps.join(exp_ids, on="exp_id", how="left_semi")
    return request_cohorts(tables.activity(spark, data_dir), exps), exps


def all_requests_analysis(spark: SparkSession, data_dir: str,
                          exp_ids: DataFrame | None = None) -> tuple[Analysis, DataFrame]:
    """Analysis of every valid request (or of those in ``exp_ids``), keyed by ``exp_id``."""
    cohorts, exps = _cohorts(spark, data_dir, exp_ids)
    units = prepare_units(cohorts, F.col("exp_toggle"), F.col("exp_os"), keys=["exp_id"],
                          linearise=False, carry=["exp_toggle", "exp_os"])
    return Analysis(units, default_metric_set(), keys=["exp_id"]), exps


def all_experiments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every valid request, keyed by ``exp_id``, in one job."""
    analysis, exps = all_requests_analysis(spark, data_dir)
    labels = valid_requests(exps).select(*REQUEST_LABELS)
    return keyed_report(analysis.wide_results, labels, ["exp_id"])


def significance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and treatment: metrics, significant ones per test, and skipped z-tests."""
    r = all_experiments_report(spark, data_dir)
    return r.groupBy("exp_id", "groups").agg(
        F.count(F.lit(1)).alias("metrics"),
        F.count(F.when(F.col("significance_ttest") == 1, 1)).alias("significant_ttest"),
        F.count(F.when(F.col("significance_ztest") == 1, 1)).alias("significant_ztest"),
        F.count(F.when(F.col("p_value_ztest_corrected").isNull(), 1)).alias("ztest_skipped"))


# ---- monitoring ----------------------------------------------------------------------------
def daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, day and row arm: distinct exposed active users and cohort rows."""
    cohorts, _ = _cohorts(spark, data_dir)
    return (cohorts.groupBy("exp_id", F.to_date("event_date").alias("day"),
                            F.coalesce(F.col("arm"), F.lit("")).alias("arm"))
            .agg(F.count_distinct(user_key()).alias("users"), F.count(F.lit(1)).alias("rows")))


def approx_arm_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per valid request and row arm: a HyperLogLog estimate of distinct exposed users.

    The sketch merges map-side and has a fixed size, so it stays cheap on every request daily;
    with a 1% relative standard deviation estimates stay well within 5% of the exact count.
    """
    cohorts, _ = _cohorts(spark, data_dir)
    return (cohorts.groupBy("exp_id", F.coalesce(F.col("arm"), F.lit("")).alias("arm"))
            .agg(F.approx_count_distinct(user_key(), rsd).cast("double").alias("users_estimate")))


def multi_arm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen in two or more arms of the same request, with the arm they are analysed in."""
    cohorts, _ = _cohorts(spark, data_dir)
    # The set of arms per user is bounded by the number of arm labels of the request.
    g = cohorts.groupBy("exp_id", user_key().alias("user_pseudo_id")).agg(
        F.sort_array(F.collect_set("arm")).alias("arms"), F.count(F.lit(1)).alias("rows"))
    return g.filter(F.size("arms") >= 2).select(
        "exp_id", "user_pseudo_id", "arms", F.element_at("arms", -1).alias("assigned_arm"), "rows")


def late_activity_rows(spark: SparkSession, data_dir: str, cutoff_days: int = 2) -> DataFrame:
    """Per valid request: cohort rows, rows loaded at or after end_date + cutoff, their users."""
    cohorts, exps = _cohorts(spark, data_dir)
    cutoff = F.date_add(F.to_date("end_date"), cutoff_days).cast("timestamp_ntz")
    late = F.col("loaded_at") >= cutoff
    g = cohorts.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.count_distinct(F.when(late, user_key())).alias("late_users"),
        F.max("loaded_at").alias("last_loaded_at"))
    reqs = valid_requests(exps).select("exp_id")
    return reqs.join(g, on="exp_id", how="left").select(
        "exp_id", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        F.coalesce("late_users", F.lit(0)).alias("late_users"), "last_loaded_at")


def hot_user_share(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Per valid request: users whose rows make up at least ``share`` of its cohort rows."""
    cohorts, _ = _cohorts(spark, data_dir)
    per_user = cohorts.groupBy("exp_id", user_key().alias("user_pseudo_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("arm").alias("arms"))
    per_user = write_once(per_user, "user-rows")
    totals = per_user.groupBy("exp_id").agg(F.sum("rows").alias("_total"))
    j = per_user.join(totals, on="exp_id")
    return (j.withColumn("row_share", F.col("rows") / F.col("_total"))
            .filter(F.col("row_share") >= F.lit(share))
            .select("exp_id", "user_pseudo_id", "rows", "row_share", "arms"))


def spread_rows(rows: DataFrame, rows_each: int = ROWS_EACH) -> DataFrame:
    """Equal rows together, in parts of about ``rows_each`` rows however many there are."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Grouping takes 0.0 and -0.0 as equal, so only by other columns does it find its rows in place.
    columns = [name for name, kind in rows.dtypes if "double" not in kind]
    return rows.repartition(max(least, -(-rows.count() // rows_each)), *columns)


def duplicate_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, distinct rows (all columns equal, NULL equal to NULL), extra copies.

    Nearly all rows differ, so a task holds as many as it reads: more rows are spread over more tasks.
    """
    a = spread_rows(tables.activity(spark, data_dir))
    copies = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy(F.to_date("event_date").alias("day"))
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")))
