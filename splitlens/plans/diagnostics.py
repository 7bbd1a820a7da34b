"""Checks and plans around experiments: split of users, size of the next one, interactions, variance."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.functions.metrics import DEFAULT_METRICS, LINEARISED_SUFFIX, MeanMetric, MetricSet
from splitlens.functions.stats import chi_square_upper_p, normal_two_sided_p
from splitlens.operators.cohort import filter_active, in_period, request_cohorts
from splitlens.operators.inference import Analysis, arm_role, comparison_label
from splitlens.operators.units import combine_units, partial_units, prepare_units, rollup_units
from splitlens.plans import tables
from splitlens.sources.scratch import write_once
from splitlens.spec import CONTROL_ARM, DEFAULT_BRAND, PLATFORMS, valid_requests

# Two-sided 5% level and 80% power, as quantiles of the normal distribution.
LEVEL_QUANTILE, POWER_QUANTILE = 1.959963985, 0.841621234


def _request_units(spark: SparkSession, data_dir: str, metrics=()) -> DataFrame:
    """Control and treatment units of every valid request, keyed by ``exp_id``."""
    cohorts = request_cohorts(tables.activity(spark, data_dir), tables.experiments(spark, data_dir))
    units = rollup_units(cohorts, keys=["exp_id"], os_col=F.col("exp_os"), metrics=metrics, carry=["exp_os"])
    return units.filter(arm_role(F.col("group_field")) != "ignored")


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test that the arms of each valid request got equally many users.

    One row per control or treatment arm; requests without a control or without a treatment have none.
    A small p-value means that the split is broken and the request's report can't be trusted.
    """
    sizes = _request_units(spark, data_dir).groupBy("exp_id", "group_field").agg(F.count(F.lit(1)).alias("sample_size"))
    # One row per arm and request: small enough to be computed twice from a written copy.
    sizes = write_once(sizes, "arm-sizes")
    totals = sizes.groupBy("exp_id").agg(
        F.sum("sample_size").alias("users"), F.count(F.lit(1)).alias("arms"),
        F.sum(F.col("sample_size").cast("double") * F.col("sample_size")).alias("squares"),
        F.bool_or(F.col("group_field") == CONTROL_ARM).alias("has_control"))
    expected = F.col("users") / F.col("arms")
    arms = sizes.join(totals.filter(F.col("has_control") & (F.col("arms") > 1)), on="exp_id").withColumn("expected_size", expected)
    distance = F.pow(F.col("sample_size") - F.col("expected_size"), F.lit(2.0)) / F.col("expected_size")
    tests = arms.groupBy("exp_id").agg(F.sum(distance).alias("chi_square"), (F.max("arms") - 1).alias("dof"))
    return arms.join(tests, on="exp_id").select(
        "exp_id", "group_field", "sample_size", "expected_size", "chi_square",
        chi_square_upper_p(F.col("chi_square"), F.col("dof")).alias("p_value"))


def sample_size_plan(spark: SparkSession, data_dir: str, first_day: str = "2024-02-26", last_day: str = "2024-03-24",
                     lift: float = 0.05) -> DataFrame:
    """Users per arm that an experiment needs to detect a relative ``lift``, per platform and metric.

    Past active users of the brand in the period are the units. The variance of a ratio metric is that
    of its linearised value, num - ratio * den over the mean of den, from one pass over the units.
    """
    start, end = _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day)
    rows = filter_active(tables.activity(spark, data_dir).filter(
        in_period(start, end) & F.col("platform_detailed").isin(*PLATFORMS) & (F.col("brand_name") == F.lit(DEFAULT_BRAND))))
    rows = rows.withColumn("arm", F.lit(None).cast("string")).withColumnRenamed("platform_detailed", "os")
    units = rollup_units(rows, keys=["os"], os_col=F.col("os"))
    long = units.select("os", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(f"{m}_num").alias("num"), F.col(f"{m}_den").alias("den"))
        for m in DEFAULT_METRICS])))
    moments = long.groupBy("os", "metric_name").agg(
        F.count(F.lit(1)).alias("units"), F.sum("num").alias("num"), F.sum("den").alias("den"), F.avg("den").alias("mean_den"),
        F.var_samp("num").alias("var_num"), F.var_samp("den").alias("var_den"), F.covar_samp("num", "den").alias("cov"))
    ratio = F.try_divide(F.col("num"), F.col("den"))
    spread = F.col("var_num") - 2 * F.col("ratio") * F.col("cov") + F.col("ratio") * F.col("ratio") * F.col("var_den")
    variance = F.try_divide(F.greatest(spread, F.lit(0.0)), F.col("mean_den") * F.col("mean_den"))
    factor = 2 * (LEVEL_QUANTILE + POWER_QUANTILE) ** 2
    needed = F.try_divide(factor * F.col("variance"), F.pow(F.lit(lift) * F.col("ratio"), F.lit(2.0)))
    return (moments.withColumn("ratio", ratio).withColumn("variance", F.when(F.col("ratio").isNotNull(), variance))
            .select("os", "metric_name", "units", "ratio", "variance", needed.alias("users_per_arm")))


def interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of requests that share users, and how one's effect on purchases depends on the other's arm.

    Each user's requests are listed once; there are at most as many as requests, which don't grow with
    the activity. Their pairs are counted where they arise, so only cells of arms are shuffled.
    """
    bought = F.col("complete_purchase_num").cast("long")
    units = _request_units(spark, data_dir, ["complete_purchase"])
    entry = F.struct("exp_id", F.col("group_field").alias("arm"), bought.alias("bought"))
    users = units.groupBy("user_pseudo_id").agg(F.collect_list(entry).alias("own")).filter(F.size("own") > 1)
    pairs = (users.select(F.explode("own").alias("a"), "own").select("a", F.explode("own").alias("b"))
             .filter(F.col("a.exp_id") != F.col("b.exp_id")))
    cells = pairs.groupBy(F.col("a.exp_id").alias("exp_id"), F.col("b.exp_id").alias("other_exp_id"),
                          F.col("a.arm").alias("arm"), F.col("b.arm").alias("other_arm")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("a.bought").alias("r"))
    cells = write_once(cells, "arm-cells")

    def cell(name: str, own: bool, other: bool) -> DataFrame:
        """Cells with a treatment or the control on each side, their values called after the cell."""
        arms = {"arm": own, "other_arm": other}
        rows = cells.filter(F.lit(True))
        for column, treated in arms.items():
            rows = rows.filter((F.col(column) != CONTROL_ARM) if treated else (F.col(column) == CONTROL_ARM))
        keys = ["exp_id", "other_exp_id", *[c for c, treated in arms.items() if treated]]
        return rows.select(*keys, F.col("n").alias(f"n_{name}"), F.col("r").alias(f"r_{name}"))

    requests = ["exp_id", "other_exp_id"]
    table = (cell("ts", True, True).join(cell("t0", True, False), on=[*requests, "arm"])
             .join(cell("0s", False, True), on=[*requests, "other_arm"]).join(cell("00", False, False), on=requests))
    names = ("ts", "t0", "0s", "00")
    r = {x: F.col(f"r_{x}") for x in names}
    variance = sum((r[x] * (1 - r[x]) / F.col(f"n_{x}") for x in names), F.lit(0.0))
    lifts = table.select(
        *requests, "arm", "other_arm", sum((F.col(f"n_{x}") for x in names), F.lit(0)).cast("long").alias("users"),
        (r["t0"] - r["00"]).alias("lift_control"), (r["ts"] - r["0s"]).alias("lift_treatment"), variance.alias("variance"))
    interaction = F.col("lift_treatment") - F.col("lift_control")
    z = F.when(F.col("variance") > 0, interaction / F.sqrt("variance"))
    return lifts.select(*requests, "arm", "other_arm", "users", F.round("lift_control", 9).alias("lift_control"),
                        F.round("lift_treatment", 9).alias("lift_treatment"), F.round(interaction, 9).alias("interaction"),
                        normal_two_sided_p(z).alias("p_value"))


def variance_reduced_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket t-tests of every valid request after removing what earlier behaviour explains.

    A user's covariate is the metric's numerator over as many days before the request as its period has,
    on its platform. ``theta`` is the slope of the linearised value on it over all compared units, and
    ``theta * (covariate - its mean)`` is taken off each unit.

    The activity is rolled up per user and day before it meets the requests, so a user's earlier days are
    read once for all of them, and a test device with many rows counts as one row a day.
    """
    exps, activity = tables.experiments(spark, data_dir), tables.activity(spark, data_dir)
    units = prepare_units(request_cohorts(activity, exps), F.col("exp_toggle"), F.col("exp_os"), keys=["exp_id"],
                          carry=["exp_toggle", "exp_os"])
    values = [F.col(m + LINEARISED_SUFFIX).alias(f"y_{m}") for m in DEFAULT_METRICS]
    units = units.filter(arm_role(F.col("group_field")) != "ignored").select(
        "exp_id", "exp_os", "user_pseudo_id", "group_field", "bakets", *values)

    days = F.date_diff("end", "start") + 1
    windows = valid_requests(exps).select("exp_id", F.date_sub("start", days).alias("since"), F.date_sub("start", 1).alias("until"))
    since, until = windows.agg(F.min("since"), F.max("until")).first()
    if since is None:
        since = until = _dt.date(1970, 1, 1)
    before = filter_active(activity.filter(
        in_period(since, until) & F.col("platform_detailed").isin(*PLATFORMS) & (F.col("brand_name") == F.lit(DEFAULT_BRAND))))
    daily = partial_units(before.select(
        "*", F.lit(None).cast("string").alias("arm"), F.to_date("event_date").alias("day"), F.col("platform_detailed").alias("exp_os")),
        keys=["exp_os", "day"])
    earlier = (units.select("exp_id", "exp_os", "user_pseudo_id").join(windows, on="exp_id").join(daily, on=["exp_os", "user_pseudo_id"])
               .filter(F.col("day").between(F.col("since"), F.col("until"))))
    covariates = combine_units(earlier, keys=["exp_id"]).select(
        "exp_id", "user_pseudo_id", *[F.col(f"{m}_num").alias(f"x_{m}") for m in DEFAULT_METRICS])
    units = write_once(units.join(covariates, on=["exp_id", "user_pseudo_id"], how="left").fillna(
        0.0, [f"x_{m}" for m in DEFAULT_METRICS]), "units-with-covariates")

    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.col("y")
    covariance = F.covar_pop(x, y)
    flat = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    slopes = units.select("exp_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(f"x_{m}").alias("x"), F.col(f"y_{m}").alias("y"))
        for m in DEFAULT_METRICS]))).groupBy("exp_id", "metric_name").agg(
        F.when(flat, 0.0).otherwise(F.try_divide(covariance, F.var_pop(x))).alias("theta"), F.avg(x).alias("mean"),
        F.when(flat, 0.0).otherwise(F.try_divide(covariance * covariance, F.var_pop(x) * F.var_pop(y))).alias("variance_removed"))
    slopes = write_once(slopes, "slopes")
    # One row per request, with a column for each metric's slope and mean.
    wide = slopes.groupBy("exp_id").agg(*[
        F.max(F.when(F.col("metric_name") == m, F.col(c))).alias(f"{c}_{m}") for m in DEFAULT_METRICS for c in ("theta", "mean")])
    adjusted = units.join(wide, on="exp_id").select("exp_id", "group_field", "bakets", *[
        (F.col(f"y_{m}") - F.col(f"theta_{m}") * (F.col(f"x_{m}") - F.col(f"mean_{m}"))).alias(m) for m in DEFAULT_METRICS])
    analysis = Analysis(adjusted, MetricSet((), tuple(MeanMetric(m, m) for m in DEFAULT_METRICS)), keys=["exp_id"])
    means = analysis.pairs.select("exp_id", comparison_label(F.col("arm")).alias("groups"), "metric_name",
                                  F.col("c_mu").alias("control"), F.col("t_mu").alias("test"))
    tests = analysis.tests.select("exp_id", "groups", "metric_name", F.col("p_value_ttest").alias("p_value"))
    return (means.join(tests, on=["exp_id", "groups", "metric_name"])
            .join(slopes.select("exp_id", "metric_name", "variance_removed"), on=["exp_id", "metric_name"])
            .select("exp_id", "groups", "metric_name", "control", "test", "p_value", "variance_removed"))
