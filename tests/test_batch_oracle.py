"""All-request and upload jobs against their reference SQL."""

import pytest

from splitlens.plans import batch as B
from splitlens.plans import batch_sql as S
from splitlens.plans import upload as U
from splitlens.plans.experiment_sql import VALIDATE_EXPERIMENT_SPECS_SQL
from tests.frames import assert_same, duck

CASES = [
    (B.validate_experiment_specs, VALIDATE_EXPERIMENT_SPECS_SQL, ["exp_id"]),
    (B.all_experiments_report, S.ALL_EXPERIMENTS_REPORT_SQL, ["exp_id", "groups", "metric_name"]),
    (B.significance_summary, S.SIGNIFICANCE_SUMMARY_SQL, ["exp_id", "groups"]),
    (B.daily_exposure, S.DAILY_EXPOSURE_SQL, ["exp_id", "day", "arm"]),
    (B.multi_arm_users, S.MULTI_ARM_USERS_SQL, ["exp_id", "user_pseudo_id"]),
    (B.late_activity_rows, S.LATE_ACTIVITY_ROWS_SQL, ["exp_id"]),
    (B.hot_user_share, S.HOT_USER_SHARE_SQL, ["exp_id", "user_pseudo_id"]),
    (B.duplicate_activity_rows, S.DUPLICATE_ACTIVITY_ROWS_SQL, ["day"]),
    (U.read_unit_upload, S.READ_UNIT_UPLOAD_SQL, None),
    (U.uploaded_units_long_results, S.UPLOADED_UNITS_LONG_RESULTS_SQL, ["exp_id", "groups", "metric_name", "metric_type"]),
    (U.uploaded_units_wide_results, S.UPLOADED_UNITS_WIDE_RESULTS_SQL, ["exp_id", "groups", "metric_name"]),
    (U.uploaded_units_report, S.UPLOADED_UNITS_REPORT_SQL, ["exp_id", "groups", "metric_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_batch_job_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), duck(sf001), sql, keys)


@pytest.mark.parametrize("job,sql,keys", [CASES[1], CASES[11]], ids=["all_experiments_report", "uploaded_units_report"])
def test_batch_job_on_odd_rows(spark, odd, job, sql, keys):
    assert_same(job(spark, odd), duck(odd), sql, keys)


def test_approx_arm_users_within_five_percent(spark, sf001):
    est = {(r.exp_id, r.arm): r.users_estimate for r in B.approx_arm_users(spark, sf001).collect()}
    exact = {(r[0], r[2]): r[3] for r in duck(sf001).execute(S.DAILY_EXPOSURE_SQL.replace(
        "CAST(event_date AS DATE) AS day, ", "NULL AS day, ")).fetchall()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_discover_metrics_on_upload(spark, sf001):
    rows = {r.metric_name: r for r in U.discover_metrics(spark, sf001).collect()}
    assert set(rows) == {"conv", "arpu", "avg_check", "order_number", "session_mean"}
    assert rows["conv"].num_column == "conv_num" and rows["conv"].den_column == "conv_den"
    assert rows["session_mean"].num_column is None and rows["session_mean"].mean_column == "session_mean"
