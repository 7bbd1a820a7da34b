"""Hand-built cases with known answers, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from splitlens.functions.hashing import bucket_of
from splitlens.functions.metrics import MetricSet, RatioMetric, discover_metric_set
from splitlens.functions.stats import normal_two_sided_p, round_half_even, student_two_sided_p
from splitlens.operators.changes import summed_changes, user_changes
from splitlens.operators.inference import Analysis, holm
from splitlens.operators.report import experiment_report
from splitlens.plans.batch import spread_rows
from splitlens.spec import ExperimentSpec, InvalidRequest


def test_normal_tail(spark):
    rows = spark.createDataFrame([(1.96,), (5.0,), (None,)], "z double").select(
        normal_two_sided_p(F.col("z")).alias("p")).collect()
    assert abs(rows[0].p - 0.0499957903) < 1e-10
    assert abs(rows[1].p - 5.7330314e-07) < 1e-13
    assert rows[2].p is None


def test_student_tail(spark):
    df = spark.createDataFrame([(1.0, 1), (3.0, 17), (1.96, 398)], "t double, nu long")
    got = [r.p for r in df.select(student_two_sided_p(F.col("t"), F.col("nu")).alias("p")).collect()]
    for g, want in zip(got, [0.5, 0.0080546968, 0.0506931604]):
        assert abs(g - want) < 1e-9


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.00015,), (0.03125,), (0.00305,)], "x double")
    assert [r.r for r in df.select(round_half_even(F.col("x")).alias("r")).collect()] == [0.0001, 0.0312, 0.0031]


def test_bucket_of_user_u1(spark):
    r = spark.createDataFrame([("u1",)], "u string").select(bucket_of(F.col("u"), F.lit("exp_a")).alias("b")).first()
    assert r.b == 63


def test_holm_example_with_null(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.005), ("e", None)],
                               "metric_name string, p double").withColumn("groups", F.lit("0 vs 1"))
    out = {r.metric_name: r for r in holm(df, "p", "pc", "sig").collect()}
    want = {"a": (0.04, 1), "b": (0.09, 0), "c": (0.09, 0), "d": (0.025, 1)}
    for k, (pc, sig) in want.items():
        assert math.isclose(out[k].pc, pc, rel_tol=1e-12) and out[k].sig == sig
    assert out["e"].pc is None and out["e"].sig == 0


def test_holm_ties_equal(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.01), ("c", 0.2)], "metric_name string, p double") \
        .withColumn("groups", F.lit("0 vs 1"))
    out = {r.metric_name: r.pc for r in holm(df, "p", "pc", "sig").collect()}
    assert out["a"] == out["b"] == pytest.approx(0.03)


def test_unpaired_columns_fail():
    discover_metric_set(["a_num", "b_num", "b_den", "a_den"])
    with pytest.raises(ValueError):
        discover_metric_set(["a_num", "b_num", "b_den"])


def test_inner_num_is_kept_in_metric_name():
    ms = discover_metric_set(["order_number_num", "order_number_den", "session_mean"])
    assert [m.name for m in ms.ratios] == ["order_number"] and [m.name for m in ms.means] == ["session_mean"]


def test_spec_validation():
    assert ExperimentSpec("ios", "t", "n", "2024-01-01", "2024-01-02", "p").failure() == "bad_os"
    assert ExperimentSpec("iOS", "t'q", "n", "2024-01-01", "2024-01-02", "p").failure() is None
    assert ExperimentSpec("iOS", "t", "n", None, "2024-01-02", "p").failure() == "missing_date"
    assert ExperimentSpec("iOS", "t", "n", "2024/01/01", "2024-01-02", "p").failure() == "bad_date"
    assert ExperimentSpec("iOS", "t", "n", "2024-02-30", "2024-03-02", "p").failure() == "bad_date"
    assert ExperimentSpec("iOS", "t", "n", "2024-03-01", "2024-01-02", "p").failure() == "reversed_period"
    with pytest.raises(InvalidRequest):
        ExperimentSpec("Android ", "t", "n", "2024-01-01", "2024-01-02", "p").validated()


GOLDEN = [  # user, arm, bucket, conv_num, avg_check_num, avg_check_den
    ("u01", "0", 0, 1.0, 100.0, 1.0), ("u02", "0", 0, 0.0, 0.0, 0.0), ("u03", "0", 1, 0.0, 0.0, 0.0),
    ("u04", "0", 2, 1.0, 50.0, 2.0), ("u05", "1", 0, 1.0, 120.0, 1.0), ("u06", "1", 1, 1.0, 200.0, 2.0),
    ("u07", "1", 1, 0.0, 0.0, 0.0), ("u08", "1", 2, 1.0, 90.0, 1.0), ("u09", "2", 0, 0.0, 0.0, 0.0),
    ("u10", "2", 1, 0.0, 0.0, 0.0), ("u11", "2", 2, 0.0, 0.0, 0.0), ("u12", "", 0, 1.0, 40.0, 1.0),
]


def _golden(spark):
    df = spark.createDataFrame(GOLDEN, "user_pseudo_id string, group_field string, bakets int, conv_num double, "
                                       "avg_check_num double, avg_check_den double")
    df = df.withColumn("conv_den", F.lit(1.0))
    ms = MetricSet((RatioMetric("conv", "conv_num", "conv_den"),
                    RatioMetric("avg_check", "avg_check_num", "avg_check_den")))
    return Analysis(df, ms)


def test_golden_wide_results(spark):
    w = {(r.groups, r.metric_name): r for r in _golden(spark).wide_results.collect()}
    conv1, avg1, conv2, avg2 = w[("0 vs 1", "conv")], w[("0 vs 1", "avg_check")], w[("0 vs 2", "conv")], w[("0 vs 2", "avg_check")]
    assert (conv1.control, conv1.test) == (0.5, 0.75) and (avg1.control, avg1.test) == (50.0, 102.5)
    assert (conv2.control, conv2.test) == (0.5, 0.0) and (avg2.control, avg2.test) == (50.0, 75.0)
    close = lambda a, b: abs(a - b) < 5e-7
    assert close(conv1.p_value_ttest, 0.373901) and close(conv1.p_value_ttest_corrected, 0.747802)
    assert close(avg1.p_value_ttest, 0.192005) and close(avg1.p_value_ttest_corrected, 0.633210)
    assert close(conv2.p_value_ttest, 0.158302) and close(avg2.p_value_ttest, 0.458628)
    assert close(conv1.p_value_ztest, 0.465209) and conv1.p_value_ztest_corrected == 1.0
    assert close(conv2.p_value_ztest, 0.147299) and close(conv2.p_value_ztest_corrected, 0.589197)
    assert avg1.p_value_ztest is None and avg1.p_value_ztest_corrected is None and avg1.significance_ztest == 0
    assert conv1.control_sample_size == 4 and conv2.test_sample_size == 3


def test_golden_report_lift(spark):
    spec = ExperimentSpec("iOS", "exp_a", "exp_a", "2024-01-01", "2024-01-02", "test")
    rep = {(r.groups, r.metric_name): r for r in experiment_report(_golden(spark).wide_results, spec).collect()}
    r = rep[("0 vs 2", "conv")]
    assert r.diff_abs == -0.5 and r.diff_rel == -100.0 and r.significance_text == "Нет стат. значимой разницы"
    assert rep[("0 vs 1", "avg_check")].diff_rel == pytest.approx(105.0)


def test_arm_order_and_roles(spark):
    rows = [(u, a, 0, 1.0, 1.0) for u, a in [("a", ""), ("b", "-1"), ("c", "0"), ("d", "2"), ("e", "10")]]
    df = spark.createDataFrame(rows, "user_pseudo_id string, group_field string, bakets int, x_num double, x_den double")
    a = Analysis(df, discover_metric_set(df.columns))
    assert sorted(r.groups for r in a.long_results.collect()) == ["0 vs 10", "0 vs 10", "0 vs 2", "0 vs 2"]


def test_no_control_gives_empty_full_schema(spark):
    df = spark.createDataFrame([("a", "1", 0, 1.0, 1.0)], "user_pseudo_id string, group_field string, bakets int, "
                                                         "x_num double, x_den double")
    w = Analysis(df, discover_metric_set(df.columns)).wide_results
    assert w.count() == 0 and len(w.columns) == 12


def test_constant_bucket_means(spark):
    rows = [("a", "0", 0, 1.0), ("b", "0", 1, 1.0), ("c", "1", 0, 1.0), ("d", "1", 1, 1.0),
            ("e", "2", 0, 2.0), ("f", "2", 1, 2.0)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, group_field string, bakets int, s_mean double")
    t = {r.groups: r.p_value for r in Analysis(df, discover_metric_set(df.columns)).ttest.collect()}
    assert t["0 vs 1"] is None and t["0 vs 2"] == 0.0


def test_zero_denominator(spark):
    rows = [("a", "0", 0, 0.0, 0.0), ("b", "1", 0, 5.0, 0.0), ("c", "0", 1, 0.0, 0.0), ("d", "1", 1, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, group_field string, bakets int, x_num double, x_den double")
    w = Analysis(df, discover_metric_set(df.columns)).wide_results.first()
    assert w.test is None


def test_equal_rows_are_spread_by_their_number(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS a", "CAST(NULL AS string) AS b")
    parts = spread_rows(rows, rows_each=100).withColumn("part", F.spark_partition_id())
    assert parts.rdd.getNumPartitions() == 30
    assert parts.distinct().count() == 1000 and parts.groupBy("part").count().agg(F.max("count")).first()[0] < 400


def test_only_changed_metrics_are_summed(spark):
    """A made-up user buys on the first day only: the second changes nothing but what the third moves to another arm."""
    schema = "user_pseudo_id string, day int, arm string, any_active int, complete_purchase long, revenue double"
    rows = spark.createDataFrame([("u", 1, "0", 1, 1, 5.0), ("u", 2, "0", 1, 0, 0.0), ("u", 3, "1", 1, 0, 0.0)], schema)
    metrics = ["complete_purchase", "arpu"]
    sums = summed_changes(user_changes(rows, "day", metrics), ["day", "group_field"], metrics)
    found = {(r.day, r.group_field, r.metric_name): (r.n, float(r.sn), float(r.sd)) for r in sums.collect()}
    assert found == {(day, arm, m): (n, n * num, n) for day, arm, n in ((1, "0", 1), (3, "0", -1), (3, "1", 1))
                     for m, num in (("complete_purchase", 1.0), ("arpu", 5.0))}


def test_pairs_read_the_bucket_sums_once_for_both_arms(spark):
    """A key without a control, a NULL key and an arm below the control have no pairs."""
    rows = [(key, arm, f"{arm}{i}", i, float(i), 2.0) for key, arms in ((1, "0 1 2 -"), (2, "1"), (None, "0 1")) for arm in arms.split() for i in (0, 1)]
    df = spark.createDataFrame(rows, "key int, group_field string, user_pseudo_id string, bakets int, x_num double, x_den double")
    pairs = Analysis(df, discover_metric_set(df.columns), keys=["key"]).pairs
    assert sorted((r.key, r.arm, r.groups, r.c_sample_size, r.t_num_total) for r in pairs.collect()) == [(1, "1", "0 vs 1", 2, 1.0), (1, "2", "0 vs 2", 2, 1.0)]
    # Once for the means over all arms, once for the arms.
    assert pairs._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
