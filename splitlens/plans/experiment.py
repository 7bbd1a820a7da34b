"""Jobs over one analysis request, chosen by ``exp_id`` (default: the valid request with the
least id). Each job reads ``daily_activity`` and ``experiments`` from ``data_dir``."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitlens.functions.metrics import (CONVERSION_COUNTERS, DEFAULT_METRICS, LINEARISED_SUFFIX,
                                         default_metric_set)
from splitlens.operators import cohort as C
from splitlens.operators.inference import Analysis, arm_role
from splitlens.operators.report import experiment_report as publish
from splitlens.operators.units import add_linearised, prepare_units, rollup_units
from splitlens.plans import tables
from splitlens.spec import ExperimentSpec, resolve_request


class RequestJob:
    """One request's lazily built cohort, units and analysis."""

    def __init__(self, spark: SparkSession, data_dir: str, exp_id: int | None = None,
                 spec: ExperimentSpec | None = None, metrics: Sequence[str] = DEFAULT_METRICS,
                 activity: DataFrame | None = None):
        self.spark = spark
        self.activity = activity if activity is not None else tables.activity(spark, data_dir)
        self.spec = spec if spec is not None else resolve_request(tables.experiments(spark, data_dir), exp_id)
        self.metrics = list(metrics)

    def cohort(self) -> DataFrame:
        rows = C.cohort_rows(self.activity, self.spec)
        return rows.withColumn("arm", C.arm_of(F.col("ab_tests"), F.lit(self.spec.exp_toggle)))

    def units(self, linearise: bool = False) -> DataFrame:
        return prepare_units(self.cohort(), F.lit(self.spec.exp_toggle), F.lit(self.spec.exp_os),
                             metrics=self.metrics, linearise=linearise)

    def analysis(self) -> Analysis:
        return Analysis(self.units(), default_metric_set().only(self.metrics))

    def report(self) -> DataFrame:
        return publish(self.analysis().wide_results, self.spec)


def _job(spark, data_dir, exp_id=None) -> RequestJob:
    return RequestJob(spark, data_dir, exp_id)


# ---- whole job -----------------------------------------------------------------------------
def experiment_report(spark: SparkSession, data_dir: str, exp_id: int | None = None) -> DataFrame:
    """The 17-column lift and significance report of one request, from daily activity."""
    return _job(spark, data_dir, exp_id).report()


def experiment_long_results(spark: SparkSession, data_dir: str, exp_id: int | None = None) -> DataFrame:
    """Per treatment and metric: a proportion row (z-test) and a mean row (bucket t-test)."""
    from splitlens.operators.inference import LONG_COLUMNS
    return _job(spark, data_dir, exp_id).analysis().long_results.select(*LONG_COLUMNS)


def experiment_wide_results(spark: SparkSession, data_dir: str, exp_id: int | None = None) -> DataFrame:
    """Both tests per treatment and metric, with Holm-corrected p-values and flags."""
    return _job(spark, data_dir, exp_id).analysis().wide_results


# ---- cohort ------------------------------------------------------------------------------
def filter_date_range(spark, data_dir, exp_id=None) -> DataFrame:
    """Activity rows whose calendar day lies in the request's period (both ends inclusive)."""
    j = _job(spark, data_dir, exp_id)
    return C.filter_date_range(j.activity, j.spec.start, j.spec.end)


def filter_segment(spark, data_dir, exp_id=None) -> DataFrame:
    """Activity rows of the request's platform and the analysed brand, compared exactly."""
    j = _job(spark, data_dir, exp_id)
    return C.filter_segment(j.activity, j.spec.exp_os)


def filter_exposed(spark, data_dir, exp_id=None) -> DataFrame:
    """Activity rows whose assignment list names the request's toggle."""
    j = _job(spark, data_dir, exp_id)
    return C.filter_exposed(j.activity, j.spec.exp_toggle)


def filter_active(spark, data_dir) -> DataFrame:
    """Activity rows flagged active (exactly 1)."""
    return C.filter_active(tables.activity(spark, data_dir))


def cohort_rows(spark, data_dir, exp_id=None) -> DataFrame:
    """The request's analysed activity rows: all four filters together."""
    j = _job(spark, data_dir, exp_id)
    return C.cohort_rows(j.activity, j.spec)


def extract_arm(spark, data_dir, exp_id=None) -> DataFrame:
    """For every activity row, the arm it records for the request's toggle."""
    j = _job(spark, data_dir, exp_id)
    return C.extract_arm(j.activity, j.spec.exp_toggle)


# ---- units -------------------------------------------------------------------------------
def rollup_units_job(spark, data_dir, exp_id=None) -> DataFrame:
    """One row per exposed active user with the arm the user is analysed in."""
    j = _job(spark, data_dir, exp_id)
    return rollup_units(j.cohort(), os_col=F.lit(j.spec.exp_os), metrics=()).select(
        "user_pseudo_id", "os", "group_field")


def user_conversion_flags(spark, data_dir, exp_id=None) -> DataFrame:
    """Per user: whether each of the 15 actions happened at least once in the period."""
    j = _job(spark, data_dir, exp_id)
    u = rollup_units(j.cohort(), os_col=F.lit(j.spec.exp_os), metrics=CONVERSION_COUNTERS)
    return u.select("user_pseudo_id", "any_active_flg", *[f"{c}_num" for c in CONVERSION_COUNTERS])


def user_money_metrics(spark, data_dir, exp_id=None) -> DataFrame:
    """Per user: numerators and denominators of the four money metrics."""
    j = _job(spark, data_dir, exp_id)
    u = rollup_units(j.cohort(), os_col=F.lit(j.spec.exp_os),
                     metrics=("arpu", "arppu", "margin_per_user", "avg_check"))
    return u.select("user_pseudo_id", "arpu_num", "arppu_num", "arppu_den", "margin_per_user_num",
                    "avg_check_num", "avg_check_den")


def prepare_units_job(spark, data_dir, exp_id=None) -> DataFrame:
    """The full 62-column unit table: ids, arm, 19 num/den pairs, linearised columns, bucket."""
    return _job(spark, data_dir, exp_id).units(linearise=True)


def preview_units(spark, data_dir, exp_id=None, rows: int = 10) -> DataFrame:
    """The first units by user id, to look at before an analysis."""
    return prepare_units_job(spark, data_dir, exp_id).orderBy("user_pseudo_id").limit(rows)


def linearize_ratios(spark, data_dir, exp_id=None) -> DataFrame:
    """Per user and ratio metric: num, den and the delta-method linearised value."""
    u = _job(spark, data_dir, exp_id).units(linearise=True)
    structs = [F.struct(F.lit(m).alias("metric_name"), F.col(f"{m}_num").alias("num"),
                        F.col(f"{m}_den").alias("den"), F.col(m + LINEARISED_SUFFIX).alias("value"))
               for m in DEFAULT_METRICS]
    return u.select("user_pseudo_id", F.inline(F.array(*structs)))


def assign_buckets_job(spark, data_dir, exp_id=None) -> DataFrame:
    """Each user's bucket (0-199) from MD5 of the id and the toggle."""
    return _job(spark, data_dir, exp_id).units().select("user_pseudo_id", "bakets")


def bucket_sizes(spark, data_dir, exp_id=None) -> DataFrame:
    """Users per (arm, bucket) for every arm label, empty buckets absent."""
    u = _job(spark, data_dir, exp_id).units()
    # Units hold one row per user, so counting rows counts distinct users.
    return u.groupBy("group_field", "bakets").agg(F.count(F.lit(1)).alias("users"))


# ---- arms --------------------------------------------------------------------------------
def _arms(spark, data_dir, exp_id) -> DataFrame:
    return _job(spark, data_dir, exp_id).units().select("group_field").distinct()


def arm_roles(spark, data_dir, exp_id=None) -> DataFrame:
    """Each arm label as control, treatment or ignored."""
    return _arms(spark, data_dir, exp_id).select("group_field", arm_role(F.col("group_field")).alias("role"))


def treatment_arms(spark, data_dir, exp_id=None) -> DataFrame:
    """Treatment arms with their 1-based position in binary string order."""
    a = _arms(spark, data_dir, exp_id).filter(arm_role(F.col("group_field")) == "treatment")
    return a.select(F.col("group_field").alias("arm"),
                    F.row_number().over(Window.orderBy("group_field")).cast("int").alias("position"))


def arm_sample_sizes(spark, data_dir, exp_id=None) -> DataFrame:
    """Unit rows of the control and each treatment arm."""
    u = _job(spark, data_dir, exp_id).units()
    return (u.filter(arm_role(F.col("group_field")) != "ignored")
            .groupBy("group_field").agg(F.count(F.lit(1)).alias("sample_size")))


def arm_totals(spark, data_dir, exp_id=None) -> DataFrame:
    """Per arm (every label) and metric: summed numerator and denominator."""
    return _job(spark, data_dir, exp_id).analysis().arm_stats.select(
        "group_field", "metric_name", "num_total", "den_total")


def arm_ratios(spark, data_dir, exp_id=None) -> DataFrame:
    """Per arm and metric: the rounded ratio estimate of the proportion row."""
    return _job(spark, data_dir, exp_id).analysis().arm_summary.select(
        "group_field", "metric_name", F.col("ratio_estimate").alias("estimate"))


def bucket_means(spark, data_dir, exp_id=None) -> DataFrame:
    """Per arm, bucket and metric: the mean of the users' linearised values."""
    return _job(spark, data_dir, exp_id).analysis().bucket_means.select(
        "group_field", "bakets", "metric_name", "bucket_mean", "users")


def mean_of_bucket_means(spark, data_dir, exp_id=None) -> DataFrame:
    """Per arm and metric: the unweighted mean of its bucket means, rounded."""
    s = _job(spark, data_dir, exp_id).analysis().arm_summary
    return s.filter(F.col("buckets") > 0).select("group_field", "metric_name", "buckets",
                                                 F.col("mean_estimate").alias("estimate"))


def pair_with_control(spark, data_dir, exp_id=None) -> DataFrame:
    """Each treatment's metric totals beside the control's."""
    return _job(spark, data_dir, exp_id).analysis().ztest.select(
        "groups", "metric_name", "control_sample_size", "test_sample_size",
        "control_num", "control_den", "test_num", "test_den")


def ztest_eligibility(spark, data_dir, exp_id=None) -> DataFrame:
    """Whether the z-test runs: num < den in both arms."""
    return _job(spark, data_dir, exp_id).analysis().ztest.select("groups", "metric_name", "eligible")


def proportion_ztest(spark, data_dir, exp_id=None) -> DataFrame:
    """Pooled two-proportion z statistic and two-sided p-value per treatment and metric."""
    return _job(spark, data_dir, exp_id).analysis().ztest.select("groups", "metric_name", "z", "p_value")


def bucket_ttest(spark, data_dir, exp_id=None) -> DataFrame:
    """Equal-variance t-test on bucket means: degrees of freedom, t and p-value."""
    return _job(spark, data_dir, exp_id).analysis().ttest.filter(F.col("kind") == "ratio").select(
        "groups", "metric_name", "dof", "t", "p_value")


def holm_ttest(spark, data_dir, exp_id=None) -> DataFrame:
    """Holm correction of the t-test p-values, one family per request."""
    return _job(spark, data_dir, exp_id).analysis().wide_results.select(
        "groups", "metric_name", "p_value_ttest", "p_value_ttest_corrected", "significance_ttest")


def holm_ztest(spark, data_dir, exp_id=None) -> DataFrame:
    """Holm correction of the z-test p-values; skipped tests still count in the family."""
    return _job(spark, data_dir, exp_id).analysis().wide_results.select(
        "groups", "metric_name", "p_value_ztest", "p_value_ztest_corrected", "significance_ztest")


def arm_bucket_coverage(spark, data_dir, exp_id=None) -> DataFrame:
    """Per analysed arm: units, filled buckets and the least and greatest bucket size."""
    u = _job(spark, data_dir, exp_id).units().filter(arm_role(F.col("group_field")) != "ignored")
    per_bucket = u.groupBy("group_field", "bakets").agg(F.count(F.lit(1)).alias("users"))
    return per_bucket.groupBy("group_field").agg(
        F.sum("users").alias("units"), F.count(F.lit(1)).alias("buckets"),
        F.min("users").alias("min_bucket_users"), F.max("users").alias("max_bucket_users"))


def experiment_arm_summary(spark, data_dir, exp_id=None) -> DataFrame:
    """Per analysed arm and metric: size, totals and both estimates."""
    s = _job(spark, data_dir, exp_id).analysis().arm_summary
    return s.filter(F.col("role") != "ignored").select(
        "group_field", "metric_name", "role", "sample_size", "num_total", "den_total",
        "ratio_estimate", "mean_estimate", "buckets")


# ---- variants of the whole job -------------------------------------------------------------
def report_by_os(spark, data_dir, exp_id=None, platforms: Sequence[str] = ("iOS", "Android")) -> DataFrame:
    """The request's report computed separately for each platform, in one scan.

    Rows of the listed platforms (exact spellings) pass the other cohort filters once; the
    platform then keys the units, buckets, tests and Holm families, so each platform is analysed
    as if the request named it.
    """
    from splitlens.operators.report import REPORT_COLUMNS, lift, significance_text
    from splitlens.functions.hashing import bucket_of

    j = _job(spark, data_dir, exp_id)
    spec = j.spec
    rows = C.filter_active(C.filter_exposed(C.filter_date_range(j.activity, spec.start, spec.end), spec.exp_toggle))
    rows = rows.filter(F.col("platform_detailed").isin(*platforms) & (F.col("brand_name") == F.lit("LO")))
    rows = rows.withColumn("arm", C.arm_of(F.col("ab_tests"), F.lit(spec.exp_toggle))).withColumnRenamed(
        "platform_detailed", "os")
    units = rollup_units(rows, keys=["os"], os_col=F.col("os"))
    units = units.withColumn("bakets", bucket_of(F.col("user_pseudo_id"), F.lit(spec.exp_toggle)))
    wide = Analysis(units, default_metric_set(), keys=["os"]).wide_results
    out = lift(wide).withColumn("significance_text", significance_text(F.col("significance_ttest")))
    labels = [F.lit(spec.period).alias("period"), F.col("os"), F.lit(spec.exp_name).alias("toggle"),
              F.lit(spec.test_params).alias("params")]
    return out.select(*labels, *REPORT_COLUMNS[4:])


def custom_query_units(spark, data_dir, exp_id=None, query: str | None = None) -> DataFrame:
    """Units from caller SQL over the activity, named ``{daily_activity}`` there, linearised and bucketed.

    The SQL must return ``user_pseudo_id``, ``group_field`` and any ``<m>_num``/``<m>_den``
    pairs; named parameters ``:start``, ``:end``, ``:os`` and ``:toggle`` are bound from the
    request. By default it is the standard purchase-conversion and revenue rollup.
    """
    from splitlens.functions.hashing import bucket_of
    from splitlens.functions.metrics import discover_metric_set

    j = _job(spark, data_dir, exp_id)
    sql = query or DEFAULT_CUSTOM_UNITS_SQL
    args = {"start": j.spec.start, "end": j.spec.end, "os": j.spec.exp_os, "toggle": j.spec.exp_toggle}
    units = spark.sql(sql, args={k: v for k, v in args.items() if f":{k}" in sql}, daily_activity=j.activity)
    metrics = discover_metric_set(units.columns)
    units = units.withColumn("bakets", bucket_of(F.coalesce(F.col("user_pseudo_id"), F.lit("")),
                                                 F.lit(j.spec.exp_toggle)))
    return add_linearised(units, metrics)


# Caller SQL example and default: purchase conversion and revenue per active user, one row per
# user, over the request's cohort; parameters are bound, never pasted into the text.
DEFAULT_CUSTOM_UNITS_SQL = """
SELECT coalesce(user_pseudo_id, '') AS user_pseudo_id,
       coalesce(max(get(filter(ab_tests, x -> x.toggle = :toggle), 0).arm), '') AS group_field,
       cast(max(CASE WHEN complete_purchase > 0 THEN 1 ELSE 0 END) AS double) AS purchase_num,
       cast(max(CASE WHEN any_active > 0 THEN 1 ELSE 0 END) AS double) AS purchase_den,
       coalesce(sum(revenue), 0D) AS revenue_num,
       cast(max(CASE WHEN any_active > 0 THEN 1 ELSE 0 END) AS double) AS revenue_den
FROM {daily_activity}
WHERE event_date >= cast(:start AS timestamp_ntz)
  AND event_date < cast(date_add(:end, 1) AS timestamp_ntz)
  AND platform_detailed = :os AND brand_name = 'LO' AND any_active = 1
  AND exists(ab_tests, x -> x.toggle = :toggle)
GROUP BY coalesce(user_pseudo_id, '')
"""


def cumulative_daily_results(spark, data_dir, exp_id=None) -> DataFrame:
    """Wide results recomputed for every end day D from start to end, one family per D.

    A user enters the shuffle once per day with activity, as what that day changes; the sums of buckets
    and arms at every D are running sums of the changes. Work before them doesn't depend on the period.
    """
    from splitlens.functions.hashing import bucket_of
    from splitlens.operators import changes

    j = _job(spark, data_dir, exp_id)
    spec = j.spec
    cohort = j.cohort().withColumn("end_day", F.to_date("event_date"))
    changed = changes.user_changes(cohort, "end_day").withColumn("bakets", bucket_of(F.col("user_pseudo_id"), F.lit(spec.exp_toggle)))
    keys = ["group_field", "bakets"]
    sums = changes.summed_changes(changed, ["end_day", *keys])
    totals = changes.running_totals(sums, "end_day", keys, F.sequence(F.lit(spec.start), F.lit(spec.end)))
    return Analysis(None, default_metric_set(), keys=["end_day"], bucket_sums=changes.as_bucket_sums(totals)).wide_results
