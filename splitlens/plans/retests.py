"""Other ways to test all requests: by rank, by who comes back, looked at daily, and split at random."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitlens.functions.metrics import DEFAULT_METRICS, DEN_SUFFIX, LINEARISED_SUFFIX, NUM_SUFFIX
from splitlens.functions.stats import normal_two_sided_p, whole
from splitlens.operators import changes
from splitlens.operators.cohort import request_cohorts, user_key
from splitlens.operators.inference import ALPHA, arm_role, comparison_label, mean_test, pooled_z
from splitlens.operators.units import prepare_units, rollup_units
from splitlens.plans import tables
from splitlens.sources.scratch import write_once
from splitlens.spec import CONTROL_ARM

# p-values below this are given as 0.
LEAST_P = 1e-12
# Random splits of the control users: one per bit of a SHA-256 digest.
SPLITS = 256
# What a unit adds to the sums of its side: all numerators, all denominators, all linearised values.
UNIT_VALUES = [m + end for end in (NUM_SUFFIX, DEN_SUFFIX, LINEARISED_SUFFIX) for m in DEFAULT_METRICS]


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_cohorts(tables.activity(spark, data_dir), tables.experiments(spark, data_dir))


def _floored(p: Column) -> Column:
    return F.when(p < LEAST_P, 0.0).otherwise(p)


def rank_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney tests of the money metrics, which a few huge orders or one test device can't decide.

    Users are first counted per value, so the many without revenue are one row. The values are then cut into
    ranges of about equal size, within which running counts are taken; ranges before add their totals. So
    no task holds all values of a request.
    """
    units = rollup_units(_cohorts(spark, data_dir), keys=["exp_id"], metrics=("arpu", "arppu", "margin_per_user"))
    values = {"arpu": F.col("arpu_num"), "margin_per_user": F.col("margin_per_user_num"),
              "arppu": F.when(F.col("arppu_den") == 1, F.col("arppu_num"))}
    long = units.filter(arm_role(F.col("group_field")) != "ignored").select("exp_id", "group_field", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.round(v, 2).alias("value")) for m, v in values.items()]))).filter("value IS NOT NULL")
    counts = long.groupBy("exp_id", "metric_name", "value", "group_field").agg(F.count(F.lit(1)).alias("n"))

    test = ["exp_id", "metric_name"]
    treated = F.when(F.col("group_field") != CONTROL_ARM, F.struct("group_field", "n"))
    # At most one entry per arm in each list.
    by_value = counts.groupBy(*test, "value").agg(
        F.sum(F.when(F.col("group_field") == CONTROL_ARM, F.col("n")).otherwise(0)).alias("n0"), F.collect_list(treated).alias("arms"))
    by_value = write_once(by_value.repartitionByRange(*test, "value").withColumn("range", F.spark_partition_id()), "value-counts")
    before = Window.partitionBy(*test).orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    ranges = by_value.groupBy(*test, "range").agg(F.min("value").alias("least"), F.sum("n0").alias("n0")).select(
        *test, "range", F.coalesce(F.sum("n0").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*test, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (by_value.withColumn("below", F.sum("n0").over(within) - F.col("n0")).join(ranges, on=[*test, "range"])
              .withColumn("below", F.col("below") + F.col("before")))

    def ties(k: Column) -> Column:
        k = k.cast("decimal(12,0)")
        return k * k * k - k

    n, n0 = F.col("n"), F.col("n0")
    control = by_value.filter("n0 > 0").groupBy(*test).agg(
        F.sum("n0").alias("size0"), F.sum(ties(n0)).alias("ties0"), F.count(F.lit(1)).alias("values0"))
    treatments = placed.select(*test, "n0", "below", F.inline("arms")).groupBy(*test, "group_field").agg(
        F.sum("n").alias("size1"), F.sum(n.cast("decimal(18,0)") * (2 * F.col("below") + n0).cast("decimal(19,0)")).alias("wins"),
        F.sum(ties(n + n0) - ties(n0)).alias("ties1"), F.count(F.when(n0 == 0, 1)).alias("values1"))
    both = treatments.join(control, on=test)
    pairs, size = F.col("size0").cast("double") * F.col("size1"), F.col("size0") + F.col("size1")
    # N + 1 - S / (N (N - 1)), with the difference taken before the division.
    spread = (ties(size) - F.col("ties0") - F.col("ties1")).cast("double") / (size.cast("double") * (size - 1))
    wins = F.col("wins").cast("double") / (2 * pairs)
    z = F.when(F.col("values0") + F.col("values1") > 1, pairs * (wins - 0.5) / F.sqrt(pairs / 12 * spread))
    return both.select("exp_id", comparison_label(F.col("group_field")).alias("groups"), "metric_name",
                       F.col("size0").alias("control_sample_size"), F.col("size1").alias("test_sample_size"),
                       wins.alias("test_wins"), _floored(normal_two_sided_p(z)).alias("p_value"))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each arm come back on each day after their first, tested against the control.

    A user counts for as many days as the period has left after the first one. Each user's days, at most as
    many as the period has, are kept in one row; all that follows is counts per arm and day.
    """
    day = F.to_date("event_date")
    users = _cohorts(spark, data_dir).groupBy("exp_id", F.to_date("end_date").alias("end"), user_key().alias("user")).agg(
        F.coalesce(F.max("arm"), F.lit("")).alias("group_field"), F.min(day).alias("first"), F.collect_set(day).alias("days"))
    # From the first day on: 1 on each day with activity, and the users who could have had some until the last.
    after = F.transform("days", lambda d: F.struct(F.date_diff(d, F.col("first")).alias("days_after"), F.lit(1).alias("seen")))
    left = F.struct(F.date_diff("end", "first").alias("days_after"), F.lit(0).alias("seen"))
    counts = (users.filter(arm_role(F.col("group_field")) != "ignored")
              .select("exp_id", "group_field", F.inline(F.concat(after, F.array(left))))
              .groupBy("exp_id", "group_field", "days_after", "seen").agg(F.count(F.lit(1)).alias("n")))
    counts = write_once(counts.filter("days_after > 0"), "days-after")

    arm = ["exp_id", "group_field", "days_after"]
    staying = counts.filter("seen = 0").select(*arm[:2], F.explode(F.sequence(F.lit(1), F.col("days_after"))).alias("days_after"), "n")
    shares = staying.groupBy(*arm).agg(F.sum("n").alias("users")).join(
        counts.filter("seen = 1").select(*arm, F.col("n").alias("returned")), on=arm, how="left").fillna(0, ["returned"])
    control = shares.filter(F.col("group_field") == CONTROL_ARM).select(
        "exp_id", "days_after", F.col("users").alias("users0"), F.col("returned").alias("returned0"))
    z = F.when(F.col("group_field") != CONTROL_ARM, pooled_z(*[F.col(c).cast("double") for c in ("returned0", "users0", "returned", "users")]))
    return shares.join(control, on=["exp_id", "days_after"], how="left").select(
        *arm, "users", "returned", (F.col("returned") / F.col("users")).alias("retention"), normal_two_sided_p(z).alias("p_value"))


def early_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day on which each comparison could have been stopped although it is looked at daily.

    The p-values are always valid: they come from a mixture of likelihood ratios, and their least value so
    far holds at every look. Sums and products of all days are running sums of what users' new rows change.
    """
    request = ["exp_id", "start", "end"]
    rows = _cohorts(spark, data_dir).withColumns(
        {"day": F.to_date("event_date"), "start": F.to_date("start_date"), "end": F.to_date("end_date")})
    sums = changes.summed_changes(changes.user_changes(rows, "day", keys=request), [*request, "day", "group_field"], products=True)
    totals = changes.running_totals(sums, "day", [*request, "group_field"], F.sequence("start", "end"))
    look = ["exp_id", "day", "metric_name"]
    daily = write_once(totals.select(*look, "group_field", F.col("n").cast("double").alias("n"), *[
        whole(F.col(c), F.col(c + "r")).alias(c) for c in ("sn", "sd", "snn", "snd", "sdd")]), "daily-sums")

    overall = daily.groupBy(*look).agg(F.try_divide(F.sum("sn"), F.sum("sd")).alias("ratio"), (F.sum("sd") / F.sum("n")).alias("mean_den"))
    n, r, sn, sd = (F.col(c) for c in ("n", "ratio", "sn", "sd"))
    squares = F.col("snn") - sn * sn / n - 2 * r * (F.col("snd") - sn * sd / n) + r * r * (F.col("sdd") - sd * sd / n)
    arms = daily.join(overall.filter("ratio IS NOT NULL"), on=look).select(
        *look, "group_field", "n", ((sn - r * sd) / n / F.col("mean_den")).alias("mean"),
        (F.greatest(squares, F.lit(0.0)) / F.col("mean_den") / F.col("mean_den")).alias("squares"))
    control = arms.filter(F.col("group_field") == CONTROL_ARM).select(*look, *[F.col(c).alias(c + "0") for c in ("n", "mean", "squares")])
    both = arms.filter(arm_role(F.col("group_field")) == "treatment").join(control, on=look).filter("n + n0 > 2")
    both = both.withColumn("v", (F.col("squares") + F.col("squares0")) / (F.col("n") + F.col("n0") - 2)).filter(F.col("v") >= 1e-12)
    h = F.col("n") * F.col("n0") / (F.col("n") + F.col("n0"))
    x, w = h * F.pow(F.col("mean") - F.col("mean0"), F.lit(2.0)) / F.col("v"), 0.01 * h
    p = F.least(F.lit(1.0), F.sqrt(1 + w) * F.exp(-x * w / (2 + 2 * w)))
    return both.withColumn("p", p).groupBy("exp_id", comparison_label(F.col("group_field")).alias("groups"), "metric_name").agg(
        F.min(F.when(F.col("p") <= ALPHA, F.col("day"))).alias("stop_day"), _floored(F.min("p")).alias("p_value"))


def aa_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often both tests raise an alarm when each request's control users are split at random.

    Each bit of a digest of the user is one split. Units of a bucket come to one task, a two-hundredth of a
    request at most, and pass through it in batches: a matrix product with the bits sums all splits at once.
    """
    units = prepare_units(_cohorts(spark, data_dir), F.col("exp_toggle"), F.col("exp_os"), keys=["exp_id"], carry=["exp_toggle", "exp_os"])
    bits = F.unhex(F.sha2(F.concat("user_pseudo_id", "exp_toggle"), 256))
    control = units.filter(F.col("group_field") == CONTROL_ARM).select("exp_id", "bakets", bits.alias("bits"), *UNIT_VALUES)
    sums = control.repartition("exp_id", "bakets").sortWithinPartitions("exp_id", "bakets").mapInPandas(
        split_sums, "exp_id long, run int, side int, metric_name string, n double, num double, den double, "
                    "k double, mean double, squares double, least double, most double")

    # Few rows per task and request; deviations are taken from the mean over all tasks before they are added.
    split = ["exp_id", "metric_name", "run"]
    k, share = F.col("k"), F.col("k") * F.coalesce("mean", F.lit(0.0))
    side = Window.partitionBy(*split, "side")
    moved = write_once(sums, "split-sums").withColumn("centre", F.try_divide(F.sum(share).over(side), F.sum(k).over(side)))
    off = F.col("squares") + k * F.pow(F.col("mean") - F.col("centre"), F.lit(2.0))
    added = {"n": F.sum, "num": F.sum, "den": F.sum, "k": F.sum, "centre": F.max, "off": F.sum}
    runs = moved.withColumn("off", off).groupBy(*split).agg(
        (F.min("least") == F.max("most")).alias("alike"),
        *[F.coalesce(how(F.when(F.col("side") == s, F.col(c))), F.lit(0.0)).alias(f"{c}{s}") for s in (0, 1) for c, how in added.items()])
    means = [c for s in "01" for c in (F.col("k" + s), F.col("centre" + s), F.coalesce(F.try_divide(F.col("off" + s), F.col("k" + s) - 1), F.lit(0.0)))]
    ttest = F.when(~F.col("alike"), mean_test(*means)[2])
    ztest = normal_two_sided_p(pooled_z(*[F.col(c) for c in ("num0", "den0", "num1", "den1")]))
    tested = runs.select(*split, (F.col("n0") + F.col("n1")).cast("long").alias("units"), ttest.alias("t"), ztest.alias("z"))
    return tested.groupBy("exp_id", "metric_name").agg(
        F.max("units").alias("units"), F.count("t").alias("ttests"), F.count(F.when(F.col("t") <= ALPHA, 1)).alias("ttest_alarms"),
        F.count("z").alias("ztests"), F.count(F.when(F.col("z") <= ALPHA, 1)).alias("ztest_alarms"))


def split_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per request, split, side and metric: users, sums, and moments of the rounded bucket means.

    Rows come sorted by request and bucket. Held at once are a batch and a request's bucket means.
    """
    def products() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for (request, bucket), rows in batch.groupby(["exp_id", "bakets"]):
                bits = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1), axis=1)
                values = np.column_stack([rows[UNIT_VALUES].to_numpy(float), np.ones(len(rows))])
                yield request, bucket, np.hstack([1 - bits, bits]).astype(float).T @ values

    m = len(DEFAULT_METRICS)
    for request, of_request in groupby(products(), key=lambda p: p[0]):
        totals, means = np.zeros((2 * SPLITS, 3 * m + 1)), []
        for _, parts in groupby(of_request, key=lambda p: p[1]):
            sums = sum(part[2] for part in parts)
            totals += sums
            with np.errstate(invalid="ignore"):
                means.append(np.round(sums[:, 2 * m:-1] / sums[:, -1:], 9))
        means = np.array(means)
        k = np.isfinite(means).sum(axis=0)
        mean = np.nansum(means, axis=0) / np.maximum(k, 1)
        moments = {"k": k, "mean": mean, "squares": np.nansum((means - mean) ** 2, axis=0),
                   "least": np.fmin.reduce(means), "most": np.fmax.reduce(means)}
        yield pd.DataFrame({
            "exp_id": request, "run": np.tile(np.repeat(np.arange(SPLITS), m), 2), "side": np.repeat([0, 1], SPLITS * m),
            "metric_name": np.tile(DEFAULT_METRICS, 2 * SPLITS), "n": np.repeat(totals[:, -1], m),
            "num": totals[:, :m].ravel(), "den": totals[:, m:2 * m].ravel(), **{c: v.ravel().astype(float) for c, v in moments.items()}})
