"""Arm statistics and the two tests, for one or many requests at once.

The unit table is read once: a single group-by per (key, arm, bucket) collects, for every
metric, the row count and the sums and counts of numerator, denominator and supplied mean
columns. That table has at most (buckets + 1) rows per arm and key, whatever the number of
users, and everything below is computed from it:

* arm totals and sample sizes, by summing over buckets;
* the linearisation means, by summing over arms;
* bucket means of linearised ratios: linearisation is affine, so the mean of the linearised
  values of a bucket is R + (mean num - R * mean den) / mean_den over the bucket's units where
  both values exist;
* the z-test on arm totals and the t-test on bucket means.

``keys`` are the columns that separate independent analyses (a request id, an end day, a
platform); every family, mean and pairing stays within its key.
"""

from __future__ import annotations

from functools import cached_property
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.metrics import LINEARISED_SUFFIX, MetricSet
from splitlens.functions.stats import (exact_part, normal_two_sided_p, rest_part, round_half_even,
                                       student_two_sided_p, whole)
from splitlens.sources.scratch import write_once
from splitlens.spec import CONTROL_ARM

ALPHA = 0.05
# Relative size of floating-point noise in averages of a few hundred doubles.
NOISE = 1e-12

LONG_COLUMNS = ["groups", "metric_name", "metric_type", "control_sample_size", "test_sample_size",
                "control", "test", "p_value"]
WIDE_COLUMNS = ["groups", "metric_name", "control_sample_size", "test_sample_size", "control", "test",
                "p_value_ttest", "p_value_ttest_corrected", "significance_ttest",
                "p_value_ztest", "p_value_ztest_corrected", "significance_ztest"]


def arm_role(arm: Column, control: str = CONTROL_ARM) -> Column:
    """'control' for the control label, 'treatment' above it in binary string order, else 'ignored'."""
    return (F.when(arm == F.lit(control), F.lit("control"))
            .when(arm > F.lit(control), F.lit("treatment"))
            .otherwise(F.lit("ignored")))


def comparison_label(arm: Column, control: str = CONTROL_ARM) -> Column:
    return F.concat(F.lit(f"{control} vs "), arm)


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def pooled_z(x0: Column, n0: Column, x1: Column, n1: Column) -> Column:
    """z of x0 of n0 against x1 of n1, pooled; NULL unless both are proper parts and not all alike."""
    q = F.try_divide(x0 + x1, n0 + n1)
    var = q * (F.lit(1.0) - q) * (F.try_divide(F.lit(1.0), n0) + F.try_divide(F.lit(1.0), n1))
    return F.when((x0 < n0) & (x1 < n1) & (var > 0), (F.try_divide(x0, n0) - F.try_divide(x1, n1)) / F.sqrt(var))


def mean_test(k0: Column, mu0: Column, v0: Column, k1: Column, mu1: Column, v1: Column) -> tuple[Column, Column, Column]:
    """Degrees of freedom, t and p-value of the equal-variance t-test, from sizes, means and variances."""
    has = (k0 > 0) & (k1 > 0)
    nu = k0 + k1 - 2
    sp2 = F.try_divide((k0 - 1) * v0 + (k1 - 1) * v1, nu.cast("double"))
    # Averages of equal values may differ in the last bits; such differences and the
    # variance they leave are rounding noise, not data.
    scale = F.greatest(F.abs(mu0), F.abs(mu1))
    same_mean = F.abs(mu0 - mu1) <= F.lit(NOISE) * scale
    flat = sp2 <= F.lit(NOISE * NOISE) * scale * scale
    se = F.sqrt(sp2 * (F.lit(1.0) / k0 + F.lit(1.0) / k1))
    t = F.when(has & (nu > 0) & ~flat, (mu0 - mu1) / se)
    p = (F.when(~has | (nu <= 0), _null("double"))
         .when(flat, F.when(same_mean, _null("double")).otherwise(F.lit(0.0)))
         .otherwise(student_two_sided_p(t, nu)))
    return F.when(has, nu).cast("long"), t, p


def holm(df: DataFrame, p: str, corrected: str, flag: str, keys: Sequence[str] = (),
         order: Sequence[str] = ("groups", "metric_name"), alpha: float = ALPHA) -> DataFrame:
    """Holm step-down correction of column ``p`` with every row of a key as one family.

    The family size m counts all rows, NULL p included. With the non-NULL p ascending,
    corrected(i) = min(1, max over j <= i of (m - j + 1) * p(j)); NULL p gives NULL and flag 0.
    The family is small (arms x metrics), so one window partition per key is cheap.
    """
    fam = list(keys) if keys else [F.lit(0)]
    whole = Window.partitionBy(*fam)
    ordered = Window.partitionBy(*fam).orderBy(F.col(p).asc_nulls_last(), *order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = F.count(F.lit(1)).over(whole)
    j = F.row_number().over(ordered)
    scaled = (m - j + 1).cast("double") * F.col(p)
    adj = F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.max(scaled).over(running)))
    out = df.withColumn(corrected, adj)
    return out.withColumn(flag, F.when(F.col(corrected) <= F.lit(alpha), 1).otherwise(0).cast("int"))


class Analysis:
    """Statistics of unit tables; each property is a DataFrame. The first one used runs the pass over the units.

    ``units`` needs ``group_field``, ``bakets`` (nullable: such rows join no bucket) and the
    metric columns, plus the ``keys`` columns. ``bucket_sums`` may be given instead.
    """

    def __init__(self, units: DataFrame | None, metrics: MetricSet, keys: Sequence[str] = (),
                 control: str = CONTROL_ARM, bucket_sums: DataFrame | None = None):
        self.units = units
        self.metrics = metrics
        self.keys = list(keys)
        self.control = control
        if bucket_sums is not None:
            self.bucket_sums = write_once(bucket_sums, "bucket-sums")

    # ---- one pass over the units -------------------------------------------------------
    @cached_property
    def bucket_sums(self) -> DataFrame:
        """Per (keys, group_field, bakets, metric): n and the sums and counts described above.

        Each unit is unpivoted to one row per metric and aggregated with a handful of
        aggregates; Spark aggregates partially before the shuffle, so the shuffle carries at
        most one row per (task, key, arm, bucket, metric).
        """
        structs = []
        for i, r in enumerate(self.metrics.ratios):
            structs.append(F.struct(
                F.lit(r.name).alias("metric_name"), F.lit(i).alias("ord"), F.lit("ratio").alias("kind"),
                F.lit(r.mean is None).alias("lin"), F.col(r.num).cast("double").alias("num"),
                F.col(r.den).cast("double").alias("den"),
                (F.col(r.mean).cast("double") if r.mean is not None else _null("double")).alias("mean")))
        base = len(self.metrics.ratios)
        for k, mm in enumerate(self.metrics.means):
            name = F.regexp_replace(F.lit(mm.name), LINEARISED_SUFFIX + "$", "")
            structs.append(F.struct(
                name.alias("metric_name"), F.lit(base + k).alias("ord"), F.lit("mean").alias("kind"),
                F.lit(False).alias("lin"), _null("double").alias("num"), _null("double").alias("den"),
                F.col(mm.column).cast("double").alias("mean")))
        long = self.units.select(*self.keys, "group_field", "bakets", F.inline(F.array(*structs)))
        num, den = F.col("num"), F.col("den")
        both = num.isNotNull() & den.isNotNull()
        # Totals are summed as decimal, so ratio estimates that fall on a rounding tie (cents
        # over a small count) do not depend on summation order; what decimal can't hold is
        # summed beside it.
        sums = long.groupBy(*self.keys, "group_field", "bakets", "metric_name", "ord", "kind", "lin").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(exact_part(num)).alias("sn"), F.sum(rest_part(num)).alias("snr"), F.count(num).alias("cn"),
            F.sum(exact_part(den)).alias("sd"), F.sum(rest_part(den)).alias("sdr"), F.count(den).alias("cd"),
            F.sum(F.when(both, num)).alias("sbn"), F.sum(F.when(both, den)).alias("sbd"),
            F.count(F.when(both, F.lit(1))).alias("cb"),
            F.sum("mean").alias("sm"), F.count("mean").alias("cm"))
        # Few rows per arm, metric and key, which a dozen small joins and windows read.
        return write_once(sums.repartition(*self.keys) if self.keys else sums.repartition(1), "bucket-sums")

    # ---- arm level ---------------------------------------------------------------------
    @cached_property
    def linearisation(self) -> DataFrame:
        """Per (keys, ratio metric): mean num and mean den over all units, and R."""
        g = self.bucket_sums.filter(F.col("kind") == "ratio").groupBy(*self.keys, "metric_name").agg(
            F.try_divide(whole(F.sum("sn"), F.sum("snr")), F.sum("cn")).alias("mean_num"),
            F.try_divide(whole(F.sum("sd"), F.sum("sdr")), F.sum("cd")).alias("mean_den"))
        return g.withColumn("ratio", F.try_divide(F.col("mean_num"), F.col("mean_den")))

    @cached_property
    def bucket_level(self) -> DataFrame:
        """Bucket sums with each bucket's mean of (linearised) values and its count of values."""
        b = self.bucket_sums.join(self.linearisation, on=[*self.keys, "metric_name"], how="left")
        r, md = F.col("ratio"), F.col("mean_den")
        cb = F.col("cb").cast("double")
        lin_mean = r + F.try_divide(F.try_divide(F.col("sbn"), cb) - r * F.try_divide(F.col("sbd"), cb), md)
        users = F.when(F.col("lin"), F.col("cb")).otherwise(F.col("cm"))
        value = F.when(F.col("lin"), lin_mean).otherwise(F.try_divide(F.col("sm"), F.col("cm").cast("double")))
        valid = F.col("bakets").isNotNull() & (users > 0) & value.isNotNull()
        return b.select(*self.keys, "group_field", "bakets", "metric_name", "ord", "kind", "n", "sn", "snr", "sd", "sdr",
                        F.when(valid, value).alias("bucket_mean"), F.when(valid, users).alias("users"))

    @cached_property
    def bucket_means(self) -> DataFrame:
        """Per (keys, group_field, bakets, metric) with at least one value: bucket_mean and users."""
        return self.bucket_level.filter(F.col("bucket_mean").isNotNull()).select(
            *self.keys, "group_field", "bakets", "metric_name", "ord", "kind", "bucket_mean", "users")

    @cached_property
    def arm_summary(self) -> DataFrame:
        """Per (keys, arm, metric), in one aggregate: role, sample size, num and den totals
        (empty sums are 0), ratio estimate, and buckets, mean and variance of bucket means."""
        g = self.bucket_level.groupBy(*self.keys, "group_field", "metric_name", "ord", "kind").agg(
            F.sum("n").alias("sample_size"),
            whole(F.sum("sn"), F.sum("snr")).alias("num_total"),
            whole(F.sum("sd"), F.sum("sdr")).alias("den_total"),
            F.count("bucket_mean").alias("buckets"),
            F.avg("bucket_mean").alias("mu"),
            F.coalesce(F.var_samp("bucket_mean"), F.lit(0.0)).alias("s2"))
        return g.select(
            *self.keys, "group_field", "metric_name", "ord", "kind",
            arm_role(F.col("group_field"), self.control).alias("role"),
            "sample_size", "num_total", "den_total",
            round_half_even(F.try_divide(F.col("num_total"), F.col("den_total"))).alias("ratio_estimate"),
            round_half_even(F.col("mu")).alias("mean_estimate"),
            F.col("buckets").cast("long").alias("buckets"), "mu", "s2")

    @property
    def arm_stats(self) -> DataFrame:
        return self.arm_summary.select(*self.keys, "group_field", "metric_name", "ord", "kind", "sample_size",
                                       "num_total", "den_total")

    # ---- treatment against control -----------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        """One row per (keys, treatment arm, metric) with both arms' statistics side by side.

        The few rows of a metric meet in a window, so the bucket sums are not summed up once per role. A key
        with NULL has no pairs.
        """
        cols = ["sample_size", "num_total", "den_total", "ratio_estimate", "mean_estimate", "buckets", "mu", "s2"]
        of_control = F.when(F.col("role") == "control", F.struct(*cols))
        arms = self.arm_summary.dropna(subset=self.keys) if self.keys else self.arm_summary
        both = arms.withColumn("_control", F.max(of_control).over(Window.partitionBy(*self.keys, "metric_name")))
        p = both.filter((F.col("role") == "treatment") & F.col("_control").isNotNull()).select(
            *self.keys, "metric_name", "ord", "kind", F.col("group_field").alias("arm"),
            *[F.col(c).alias(f"t_{c}") for c in cols], *[F.col(f"_control.{c}").alias(f"c_{c}") for c in cols])
        return p.withColumn("groups", comparison_label(F.col("arm"), self.control))

    @cached_property
    def tests(self) -> DataFrame:
        """Both tests on every pair: the z-test on arm totals, the t-test on bucket means."""
        x0, n0, x1, n1 = (F.col(c) for c in ("c_num_total", "c_den_total", "t_num_total", "t_den_total"))
        z = F.when(F.col("kind") == "ratio", pooled_z(x0, n0, x1, n1))
        dof, t, tp = mean_test(*[F.col(f"{arm}_{c}") for arm in "ct" for c in ("buckets", "mu", "s2")])
        return self.pairs.select(
            *self.keys, "groups", "arm", "metric_name", "ord", "kind",
            F.col("c_sample_size").alias("control_sample_size"),
            F.col("t_sample_size").alias("test_sample_size"),
            x0.alias("control_num"), n0.alias("control_den"), x1.alias("test_num"), n1.alias("test_den"),
            F.col("c_ratio_estimate").alias("control_ratio"), F.col("t_ratio_estimate").alias("test_ratio"),
            F.col("c_mean_estimate").alias("control_mean"), F.col("t_mean_estimate").alias("test_mean"),
            ((x0 < n0) & (x1 < n1)).alias("eligible"), z.alias("z"), normal_two_sided_p(z).alias("p_value_ztest"),
            dof.alias("dof"), t.alias("t"), tp.alias("p_value_ttest"))

    @property
    def ztest(self) -> DataFrame:
        """Pooled two-proportion z-test per pair, run only when num < den in both arms."""
        return self.tests.filter(F.col("kind") == "ratio").select(
            *self.keys, "groups", "arm", "metric_name", "ord", "control_sample_size", "test_sample_size",
            "control_num", "control_den", "test_num", "test_den",
            F.col("control_ratio").alias("control"), F.col("test_ratio").alias("test"),
            "eligible", "z", F.col("p_value_ztest").alias("p_value"))

    @property
    def ttest(self) -> DataFrame:
        """Equal-variance Student t-test per pair on the arms' bucket means."""
        return self.tests.select(
            *self.keys, "groups", "arm", "metric_name", "ord", "kind", "control_sample_size", "test_sample_size",
            F.col("control_mean").alias("control"), F.col("test_mean").alias("test"),
            "dof", "t", F.col("p_value_ttest").alias("p_value"))

    # ---- results -------------------------------------------------------------------------
    @cached_property
    def long_results(self) -> DataFrame:
        """A 'proportion' row (z-test) per ratio metric and a 'mean' row (t-test) per metric."""
        prop = self.ztest.select(*self.keys, "groups", "metric_name", F.lit("proportion").alias("metric_type"),
                                 "control_sample_size", "test_sample_size", "control", "test", "p_value")
        mean = self.ttest.select(*self.keys, "groups", "metric_name", F.lit("mean").alias("metric_type"),
                                 "control_sample_size", "test_sample_size", "control", "test", "p_value")
        return prop.unionByName(mean)

    @cached_property
    def wide_results(self) -> DataFrame:
        """Both tests side by side per (keys, groups, ratio metric), with Holm corrections.

        Ratio metrics are exactly those with both a proportion and a mean row. Sizes and
        estimates come from the proportion row; a 0/0 ratio falls back to the mean row's
        estimate (which is then near the pooled ratio), a nonzero/0 ratio stays NULL.
        """
        zero0 = (F.col("control_num") == 0) & (F.col("control_den") == 0)
        zero1 = (F.col("test_num") == 0) & (F.col("test_den") == 0)
        w = self.tests.filter(F.col("kind") == "ratio").select(
            *self.keys, "groups", "metric_name", "control_sample_size", "test_sample_size",
            F.when(zero0, F.col("control_mean")).otherwise(F.col("control_ratio")).alias("control"),
            F.when(zero1, F.col("test_mean")).otherwise(F.col("test_ratio")).alias("test"),
            "p_value_ttest", "p_value_ztest")
        w = holm(w, "p_value_ttest", "p_value_ttest_corrected", "significance_ttest", self.keys)
        w = holm(w, "p_value_ztest", "p_value_ztest_corrected", "significance_ztest", self.keys)
        return w.select(*self.keys, *WIDE_COLUMNS)
