"""Tests by rank, retention, daily looks and random splits against plain computations over units."""

import datetime as dt
import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.plans import experiment, retests, tables
from splitlens.plans.experiment import RequestJob
from splitlens.spec import resolve_request, valid_requests


@pytest.fixture(scope="module")
def units(spark, odd):
    """Prepared units of two valid requests, as pandas tables by request."""
    ids = [r.exp_id for r in valid_requests(tables.experiments(spark, odd)).select("exp_id").orderBy("exp_id").collect()][:2]
    return {i: experiment.prepare_units_job(spark, odd, i).toPandas() for i in ids}


def by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def normal_p(z):
    return math.erfc(abs(z) / math.sqrt(2))


def z_of(x0, n0, x1, n1):
    """p-value of two pooled proportions, None if the test isn't run."""
    if not (x0 < n0 and x1 < n1) or x0 + x1 == 0:
        return None
    q = (x0 + x1) / (n0 + n1)
    return normal_p((x0 / n0 - x1 / n1) / math.sqrt(q * (1 - q) * (1 / n0 + 1 / n1)))


def t_of(a, b):
    """p-value of the equal-variance t-test on two lists, by summing the density over an angle."""
    dof = len(a) + len(b) - 2
    if not len(a) or not len(b) or dof <= 0 or len({*a, *b}) == 1:
        return None
    v = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / dof
    if v == 0:
        return 0.0
    limit = math.atan(abs(a.mean() - b.mean()) / math.sqrt(v * (1 / len(a) + 1 / len(b)) * dof))
    angles = (np.arange(20000) + 0.5) * math.pi / 40000
    density = np.cos(angles) ** (dof - 1)
    return density[angles > limit].sum() / density.sum()


def treatments(own):
    return [a for a in own["group_field"].unique() if a > "0"] if (own["group_field"] == "0").any() else []


def test_ranks(spark, odd, units):
    found = by_key(retests.rank_test_report(spark, odd), "exp_id", "groups", "metric_name")
    for i, own in units.items():
        for arm in treatments(own):
            for metric in ("arpu", "margin_per_user", "arppu"):
                rows = own[own["arppu_den"] == 1] if metric == "arppu" else own
                a, b = (rows.loc[rows["group_field"] == g, metric + "_num"].round(2).to_numpy() for g in ("0", arm))
                if not len(a) or not len(b):
                    assert (i, f"0 vs {arm}", metric) not in found
                    continue
                r, n = found[i, f"0 vs {arm}", metric], len(a) + len(b)
                wins = ((b[:, None] > a).sum() + (b[:, None] == a).sum() / 2) / len(a) / len(b)
                _, k = np.unique(np.concatenate([a, b]), return_counts=True)
                k = k.astype(float)
                assert (r.control_sample_size, r.test_sample_size) == (len(a), len(b)) and r.test_wins == pytest.approx(wins)
                if len(k) == 1:
                    assert r.p_value is None
                    continue
                v = len(a) * len(b) / 12 * (n + 1 - (k**3 - k).sum() / n / (n - 1))
                assert r.p_value == pytest.approx(normal_p(len(a) * len(b) * (wins - 0.5) / math.sqrt(v)), abs=1e-9)


def test_retention(spark, odd, units):
    found = by_key(retests.retention_report(spark, odd), "exp_id", "group_field", "days_after")
    for i, own in units.items():
        spec, days = resolve_request(tables.experiments(spark, odd), i), defaultdict(set)
        for r in experiment.cohort_rows(spark, odd, i).select("user_pseudo_id", F.to_date("event_date").alias("day")).collect():
            days[r.user_pseudo_id or ""].add(r.day)
        counts = defaultdict(lambda: [0, 0])
        for user, arm in zip(own["user_pseudo_id"], own["group_field"]):
            first = min(days[user])
            for d in range(1, (spec.end - first).days + 1 if arm >= "0" else 1):
                counts[i, arm, d][0] += 1
                counts[i, arm, d][1] += first + dt.timedelta(d) in days[user]
        assert {k: [r.users, r.returned] for k, r in found.items() if k[0] == i} == counts
        for (_, arm, d), (users, returned) in counts.items():
            n, x = counts.get((i, "0", d), (0, 0))
            p = None if arm == "0" or not n else z_of(x, n, returned, users)
            assert found[i, arm, d].p_value == (None if p is None else pytest.approx(p, abs=1e-9))


def test_daily_looks(spark, odd, units):
    """The least p-value over all days, each computed anew from the units of the days so far."""
    found = by_key(retests.early_stop_report(spark, odd), "exp_id", "groups", "metric_name")
    i = next(i for i, own in units.items() if treatments(own))
    spec, activity = resolve_request(tables.experiments(spark, odd), i), tables.activity(spark, odd)
    least, stops = {}, {}
    seen = sorted(r.day for r in experiment.cohort_rows(spark, odd, i).select(F.to_date("event_date").alias("day")).distinct().collect())
    for day in seen:
        own = RequestJob(spark, odd, spec=spec, activity=activity.where(F.to_date("event_date") <= F.lit(day))).units(linearise=True).toPandas()
        for arm in treatments(own):
            for metric in ("complete_purchase", "arpu", "avg_check"):
                a, b = (own.loc[own["group_field"] == g, metric + "_num_tailor_mean"].dropna().to_numpy(float) for g in ("0", arm))
                if not len(a) or not len(b) or len(a) + len(b) == 2:
                    continue
                v = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)
                if v < 1e-12:
                    continue
                h = len(a) * len(b) / (len(a) + len(b))
                x, w = h * (b.mean() - a.mean()) ** 2 / v, 0.01 * h
                p, key = min(1.0, math.sqrt(1 + w) * math.exp(-x * w / (2 + 2 * w))), (f"0 vs {arm}", metric)
                least[key] = min(p, least.get(key, 1.0))
                if p <= 0.05:
                    stops.setdefault(key, day)
    own = {k[1:]: r for k, r in found.items() if k[0] == i and k[2] in ("complete_purchase", "arpu", "avg_check")}
    assert own.keys() == least.keys() and least
    for key, r in own.items():
        assert r.p_value == pytest.approx(least[key], abs=1e-9) and r.stop_day == stops.get(key)


def test_random_splits(spark, odd, units):
    """Counts of z-tests and their alarms, and of t-tests, over all splits of one request's control users."""
    found = by_key(retests.aa_test_report(spark, odd), "exp_id", "metric_name")
    for i, own in units.items():
        own, toggle = own[own["group_field"] == "0"], resolve_request(tables.experiments(spark, odd), i).exp_toggle
        if own.empty:
            assert not [k for k in found if k[0] == i]
            continue
        digests = [hashlib.sha256((u + toggle).encode()).digest() for u in own["user_pseudo_id"]]
        bits = np.array([[d[r // 8] >> (7 - r % 8) & 1 for r in range(256)] for d in digests])
        for metric in ("complete_purchase", "arppu"):
            num, den = own[metric + "_num"].to_numpy(), own[metric + "_den"].to_numpy()
            p = [z_of(num[b == 0].sum(), den[b == 0].sum(), num[b == 1].sum(), den[b == 1].sum()) for b in bits.T]
            p = [x for x in p if x is not None]
            r, t = found[i, metric], []
            assert (r.units, r.ztests, r.ztest_alarms) == (len(own), len(p), sum(x <= 0.05 for x in p))
            for b in bits.T:
                halves = own[b == 0], own[b == 1]
                t.append(t_of(*[half.groupby("bakets")[metric + "_num_tailor_mean"].mean().round(9).to_numpy() for half in halves]))
            t = [x for x in t if x is not None]
            assert (r.ttests, r.ttest_alarms) == (len(t), sum(x <= 0.05 for x in t))
