"""Diagnostics and history against plain computations over the same tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.functions.stats import chi_square_upper_p
from splitlens.operators.units import rollup_units
from splitlens.plans import diagnostics, experiment, history, tables
from splitlens.sources.store import STORE_COLUMNS
from splitlens.spec import valid_requests


@pytest.fixture(scope="module")
def requests(spark, odd):
    """Units of some valid requests, by request: (user, arm, bought)."""
    ids = [r.exp_id for r in valid_requests(tables.experiments(spark, odd)).select("exp_id").orderBy("exp_id").collect()][:4]
    found = {}
    for i in ids:
        arms = {r.user_pseudo_id: r.group_field for r in experiment.rollup_units_job(spark, odd, i).collect()}
        flags = {r.user_pseudo_id: r.complete_purchase_num for r in experiment.user_conversion_flags(spark, odd, i).collect()}
        found[i] = {u: (arm, flags[u]) for u, arm in arms.items() if arm >= "0"}
    return found


def test_chi_square_tail(spark):
    row = spark.range(1).select(chi_square_upper_p(F.lit(5.0), F.lit(2)).alias("p"), chi_square_upper_p(F.lit(0.0), F.lit(3)).alias("one"),
                                chi_square_upper_p(F.lit(900.0), F.lit(1)).alias("zero")).first()
    assert row.p == pytest.approx(0.0820849986, abs=1e-10) and row.one == 1 and row.zero == 0


def test_sample_ratios(spark, odd, requests):
    found = defaultdict(dict)
    for r in diagnostics.sample_ratio_check(spark, odd).collect():
        found[r.exp_id][r.group_field] = r
    for i, units in requests.items():
        sizes = defaultdict(int)
        for arm, _ in units.values():
            sizes[arm] += 1
        if "0" not in sizes or len(sizes) < 2:
            assert i not in found
            continue
        expected = len(units) / len(sizes)
        assert {a: r.sample_size for a, r in found[i].items()} == sizes
        for r in found[i].values():
            assert r.expected_size == pytest.approx(expected)
            assert r.chi_square == pytest.approx(sum((n - expected) ** 2 / expected for n in sizes.values()))


def test_interactions(spark, odd, requests):
    found = {(r.exp_id, r.other_exp_id, r.arm, r.other_arm): r for r in diagnostics.interaction_report(spark, odd).collect()}
    seen = 0
    for a, units in requests.items():
        for b, others in requests.items():
            cells = defaultdict(list)
            for user in units.keys() & others.keys() if a != b else ():
                cells[units[user][0], others[user][0]].append(units[user][1])
            for t, s in cells:
                four = [cells.get(x) for x in ((t, s), (t, "0"), ("0", s), ("0", "0"))]
                if t == "0" or s == "0" or not all(four):
                    assert (a, b, t, s) not in found
                    continue
                r, seen = found[a, b, t, s], seen + 1
                ts, t0, os, oo = map(np.mean, four)
                assert r.users == sum(map(len, four)) and r.lift_control == pytest.approx(t0 - oo, abs=1e-9)
                assert r.interaction == pytest.approx(ts - os - t0 + oo, abs=2e-9)
                variance = sum(np.mean(x) * (1 - np.mean(x)) / len(x) for x in four)
                if variance:
                    assert r.p_value == pytest.approx(math.erfc(abs(ts - os - t0 + oo) / math.sqrt(2 * variance)), abs=1e-9)
                else:
                    assert r.p_value is None
    assert seen


def test_sample_sizes_follow_variance_and_lift(spark, odd):
    plan = {(r.os, r.metric_name): r for r in diagnostics.sample_size_plan(spark, odd).collect()}
    half = {(r.os, r.metric_name): r for r in diagnostics.sample_size_plan(spark, odd, lift=0.1).collect()}
    rows = tables.activity(spark, odd).where(
        "any_active = 1 and brand_name = 'LO' and platform_detailed = 'iOS' and to_date(event_date) between '2024-02-26' and '2024-03-24'")
    users = defaultdict(lambda: [0.0, 0])
    for r in rows.select("user_pseudo_id", "revenue", "complete_purchase").collect():
        users[r.user_pseudo_id or ""][0] += r.revenue or 0.0
        users[r.user_pseudo_id or ""][1] += r.complete_purchase
    num, den = np.array(list(users.values())).T
    ratio = num.sum() / den.sum()
    variance = np.var((num - ratio * den) / den.mean(), ddof=1)
    r = plan["iOS", "avg_check"]
    assert len(plan) == 38 and r.units == len(users) and r.ratio == pytest.approx(ratio) and r.variance == pytest.approx(variance)
    assert r.users_per_arm == pytest.approx(2 * (1.959963985 + 0.841621234) ** 2 * variance / (0.05 * ratio) ** 2)
    for key, r in plan.items():
        assert r.users_per_arm is None or half[key].users_per_arm == pytest.approx(r.users_per_arm / 4)


def test_variance_reduction(spark, odd, requests):
    found = {(r.exp_id, r.groups, r.metric_name): r for r in diagnostics.variance_reduced_report(spark, odd).collect()}
    for i, units in list(requests.items())[:2]:
        spec = valid_requests(tables.experiments(spark, odd)).where(F.col("exp_id") == i).first()
        days = (spec.end - spec.start).days + 1
        value = {r.user_pseudo_id: r.value for r in experiment.linearize_ratios(spark, odd, i).where("metric_name = 'arpu'").collect()}
        bucket = {r.user_pseudo_id: r.bakets for r in experiment.assign_buckets_job(spark, odd, i).collect()}
        before, day = defaultdict(float), F.to_date("event_date")
        rows = tables.activity(spark, odd).where("any_active = 1 and brand_name = 'LO'").where(F.col("platform_detailed") == spec.exp_os)
        for r in rows.where((day < spec.start) & (day >= F.date_sub(F.lit(spec.start), days))).collect():
            before[r.user_pseudo_id or ""] += r.revenue or 0.0
        x, y = (np.array([of[u] for u in units]) for of in (defaultdict(float, before), value))
        theta = np.cov(x, y, ddof=0)[0, 1] / x.var() if x.var() and y.var() else 0.0
        adjusted = y - theta * (x - x.mean())
        means = defaultdict(lambda: defaultdict(list))
        for user, z in zip(units, adjusted):
            means[units[user][0]][bucket[user]].append(z)
        means = {arm: np.array([np.mean(z) for z in own.values()]) for arm, own in means.items()}
        for arm in means.keys() - {"0"} if "0" in means else ():
            r, a, b = found[i, f"0 vs {arm}", "arpu"], means["0"], means[arm]
            assert r.control == pytest.approx(a.mean()) and r.test == pytest.approx(b.mean())
            assert r.variance_removed == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2 if theta else 0.0, abs=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_history_replays_all_saves(spark, folder, request):
    data = request.getfixturevalue(folder)
    store = [[tuple(r[c] for c in STORE_COLUMNS), None, None] for r in
             spark.read.parquet(tables.table_path(data, "results_store")).collect()]
    past = []
    for save in spark.read.parquet(tables.table_path(data, "report_saves")).orderBy("saved_at", "save_id").collect():
        rows = [r.asDict() for r in save.results or [] if r is not None]
        if not rows:
            continue
        key = (save.os, save.toggle, save.params)
        past += [[*row[:2], save.save_id] for row in store if row[0][1:4] == key]
        labels = {c: save[c] for c in ("period", "os", "toggle", "params")}
        store = [row for row in store if row[0][1:4] != key] + [[tuple((r | labels)[c] for c in STORE_COLUMNS), save.save_id, None] for r in rows]
    found = [[tuple(r[c] for c in STORE_COLUMNS), r.save_id, r.replaced_by] for r in history.store_history(spark, data).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, store + past))


def test_preview_shows_the_first_units(spark, sf0001):
    ids = [r.user_pseudo_id for r in experiment.preview_units(spark, sf0001).collect()]
    assert ids == sorted(r.user_pseudo_id for r in experiment.rollup_units_job(spark, sf0001).collect())[:10]


def test_arms_of_users_are_found_without_sorting_rows(spark):
    """The greatest arm, a text, is sought among a user's arms and not among all rows."""
    rows = spark.createDataFrame([("a", "0", 1), ("a", "1", 1), ("a", "0", 1), (None, None, 1)], "user_pseudo_id string, arm string, any_active int")
    units = rollup_units(rows, metrics=()).select("user_pseudo_id", "group_field")
    assert sorted(tuple(r) for r in units.collect()) == [("", ""), ("a", "1")]
    assert units._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
