"""Single-request jobs against their reference SQL at scale 0.01."""

import pytest

from splitlens.plans import batch as B
from splitlens.plans import experiment as E
from splitlens.plans import experiment_sql as S
from tests.frames import assert_same, duck

CASES = [
    (E.experiment_report, S.EXPERIMENT_REPORT_SQL, ["groups", "metric_name"]),
    (E.experiment_long_results, S.EXPERIMENT_LONG_RESULTS_SQL, ["groups", "metric_name", "metric_type"]),
    (E.experiment_wide_results, S.EXPERIMENT_WIDE_RESULTS_SQL, ["groups", "metric_name"]),
    (E.filter_date_range, S.FILTER_DATE_RANGE_SQL, None),
    (E.filter_segment, S.FILTER_SEGMENT_SQL, None),
    (E.filter_exposed, S.FILTER_EXPOSED_SQL, None),
    (E.filter_active, S.FILTER_ACTIVE_SQL, None),
    (E.cohort_rows, S.COHORT_ROWS_SQL, None),
    (E.extract_arm, S.EXTRACT_ARM_SQL, None),
    (E.rollup_units_job, S.ROLLUP_UNITS_SQL, ["user_pseudo_id"]),
    (E.user_conversion_flags, S.USER_CONVERSION_FLAGS_SQL, ["user_pseudo_id"]),
    (E.user_money_metrics, S.USER_MONEY_METRICS_SQL, ["user_pseudo_id"]),
    (E.linearize_ratios, S.LINEARIZE_RATIOS_SQL, ["user_pseudo_id", "metric_name"]),
    (E.assign_buckets_job, S.ASSIGN_BUCKETS_SQL, ["user_pseudo_id"]),
    (E.bucket_sizes, S.BUCKET_SIZES_SQL, ["group_field", "bakets"]),
    (E.arm_roles, S.ARM_ROLES_SQL, ["group_field"]),
    (E.treatment_arms, S.TREATMENT_ARMS_SQL, ["arm"]),
    (E.arm_sample_sizes, S.ARM_SAMPLE_SIZES_SQL, ["group_field"]),
    (E.arm_totals, S.ARM_TOTALS_SQL, ["group_field", "metric_name"]),
    (E.arm_ratios, S.ARM_RATIOS_SQL, ["group_field", "metric_name"]),
    (E.bucket_means, S.BUCKET_MEANS_SQL, ["group_field", "bakets", "metric_name"]),
    (E.mean_of_bucket_means, S.MEAN_OF_BUCKET_MEANS_SQL, ["group_field", "metric_name"]),
    (E.pair_with_control, S.PAIR_WITH_CONTROL_SQL, ["groups", "metric_name"]),
    (E.ztest_eligibility, S.ZTEST_ELIGIBILITY_SQL, ["groups", "metric_name"]),
    (E.proportion_ztest, S.PROPORTION_ZTEST_SQL, ["groups", "metric_name"]),
    (E.bucket_ttest, S.BUCKET_TTEST_SQL, ["groups", "metric_name"]),
    (E.holm_ttest, S.HOLM_TTEST_SQL, ["groups", "metric_name"]),
    (E.holm_ztest, S.HOLM_ZTEST_SQL, ["groups", "metric_name"]),
    (E.arm_bucket_coverage, S.ARM_BUCKET_COVERAGE_SQL, ["group_field"]),
    (E.experiment_arm_summary, S.EXPERIMENT_ARM_SUMMARY_SQL, ["group_field", "metric_name"]),
    (E.report_by_os, S.REPORT_BY_OS_SQL, ["os", "groups", "metric_name"]),
    (E.cumulative_daily_results, S.CUMULATIVE_DAILY_RESULTS_SQL, ["end_day", "groups", "metric_name"]),
    (B.scan_daily_activity, S.SCAN_DAILY_ACTIVITY_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), duck(sf001), sql, keys)


ODD_CASES = CASES[:3] + CASES[-3:]


@pytest.mark.parametrize("job,sql,keys", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql, keys):
    assert_same(job(spark, odd), duck(odd), sql, keys)
