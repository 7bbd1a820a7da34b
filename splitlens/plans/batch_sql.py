"""Reference SQL (DuckDB dialect) for the all-request and upload jobs."""

from __future__ import annotations

from splitlens.functions.metrics import CONVERSION_COUNTERS
from splitlens.plans.experiment_sql import (REPORT_BODY, VALID_REQUESTS_CTE, _cohort_cte, _units_cte,
                                            analysis_ctes)

_KEYED = ("WITH " + VALID_REQUESTS_CTE + "," + _cohort_cte("valid_req", keyed=True) + ","
          + _units_cte("exp_id", toggle="exp_toggle") + "," + analysis_ctes("exp_id"))

ALL_EXPERIMENTS_REPORT_SQL = _KEYED + f"""
SELECT w.exp_id, r.start_date || ' - ' || r.end_date AS period, r.exp_os AS os, r.exp_name AS toggle,
  r.test_params AS params, {REPORT_BODY}
FROM wide_results w JOIN valid_req r USING (exp_id)
"""

SIGNIFICANCE_SUMMARY_SQL = f"""
SELECT exp_id, groups, count(*) AS metrics,
  count(*) FILTER (WHERE significance_ttest = 1) AS significant_ttest,
  count(*) FILTER (WHERE significance_ztest = 1) AS significant_ztest,
  count(*) FILTER (WHERE p_value_ztest_corrected IS NULL) AS ztest_skipped
FROM ({ALL_EXPERIMENTS_REPORT_SQL}) GROUP BY exp_id, groups
"""

_COHORTS = "WITH " + VALID_REQUESTS_CTE + "," + _cohort_cte("valid_req", keyed=True)

DAILY_EXPOSURE_SQL = _COHORTS + """
SELECT exp_id, CAST(event_date AS DATE) AS day, coalesce(arm, '') AS arm,
  count(DISTINCT coalesce(user_pseudo_id, '')) AS users, count(*) AS rows
FROM cohort GROUP BY ALL"""

MULTI_ARM_USERS_SQL = _COHORTS + """
SELECT exp_id, user_pseudo_id, arms, arms[-1] AS assigned_arm, rows FROM (
  SELECT exp_id, coalesce(user_pseudo_id, '') AS user_pseudo_id,
    list_sort(list_distinct(list(arm) FILTER (WHERE arm IS NOT NULL))) AS arms, count(*) AS rows
  FROM cohort GROUP BY ALL) WHERE len(arms) >= 2"""

LATE_ACTIVITY_ROWS_SQL = _COHORTS + """
SELECT r.exp_id, coalesce(g.rows, 0) AS rows, coalesce(g.late_rows, 0) AS late_rows,
  coalesce(g.late_users, 0) AS late_users, g.last_loaded_at
FROM valid_req r LEFT JOIN (
  SELECT exp_id, count(*) AS rows,
    count(*) FILTER (WHERE loaded_at >= CAST(CAST(end_date AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
    count(DISTINCT coalesce(user_pseudo_id, '')) FILTER (
      WHERE loaded_at >= CAST(CAST(end_date AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_users,
    max(loaded_at) AS last_loaded_at
  FROM cohort GROUP BY exp_id) g USING (exp_id)"""

HOT_USER_SHARE_SQL = _COHORTS + """
SELECT exp_id, user_pseudo_id, rows, rows / total AS row_share, arms FROM (
  SELECT exp_id, coalesce(user_pseudo_id, '') AS user_pseudo_id, count(*) AS rows,
    count(DISTINCT arm) AS arms, sum(count(*)) OVER (PARTITION BY exp_id) AS total
  FROM cohort GROUP BY exp_id, coalesce(user_pseudo_id, '')) WHERE rows / total >= 0.01"""

_ACTIVITY_COLUMNS = ", ".join(["user_pseudo_id", "event_date", "platform_detailed", "brand_name", "ab_tests",
                               "any_active", *CONVERSION_COUNTERS, "revenue", "margin", "loaded_at"])

DUPLICATE_ACTIVITY_ROWS_SQL = f"""
SELECT day, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS extra_copies
FROM (SELECT CAST(event_date AS DATE) AS day, count(*) AS copies FROM daily_activity GROUP BY {_ACTIVITY_COLUMNS})
GROUP BY day"""

# ---- uploads -----------------------------------------------------------------------------
_UPLOAD_RATIOS = ("conv", "arpu", "avg_check", "order_number")


def _nan(c: str) -> str:
    # Detects NaN through its text form: every NaN bit pattern prints as 'nan' or '-nan'.
    return f"CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END"


_UPLOAD_ULONG = "\n  UNION ALL\n".join(
    [f"  SELECT exp_id, coalesce(user_pseudo_id, '') AS user_pseudo_id, coalesce(group_field, '') AS group_field, "
     f"bakets, '{m}' AS metric_name, {i} AS ord, 'ratio' AS kind, {_nan(m + '_num')} AS num, "
     f"{_nan(m + '_den')} AS den, NULL::DOUBLE AS mean_value FROM unit_upload"
     for i, m in enumerate(_UPLOAD_RATIOS)]
    + [f"  SELECT exp_id, coalesce(user_pseudo_id, '') AS user_pseudo_id, coalesce(group_field, '') AS group_field, "
       f"bakets, 'session_mean' AS metric_name, 4 AS ord, 'mean' AS kind, NULL::DOUBLE AS num, NULL::DOUBLE AS den, "
       f"{_nan('session_mean')} AS mean_value FROM unit_upload"])

_UPLOAD = "WITH ulong AS (\n" + _UPLOAD_ULONG + "\n)," + analysis_ctes("exp_id")

UPLOADED_UNITS_LONG_RESULTS_SQL = _UPLOAD + "\nSELECT * FROM long_results"
UPLOADED_UNITS_WIDE_RESULTS_SQL = _UPLOAD + "\nSELECT * FROM wide_results"
UPLOADED_UNITS_REPORT_SQL = _UPLOAD + f"""
SELECT w.exp_id, r.start_date || ' - ' || r.end_date AS period, r.exp_os AS os, r.exp_name AS toggle,
  r.test_params AS params, {REPORT_BODY}
FROM wide_results w LEFT JOIN experiments r USING (exp_id)
"""

READ_UNIT_UPLOAD_SQL = f"""
SELECT exp_id, coalesce(user_pseudo_id, '') AS user_pseudo_id, os, coalesce(group_field, '') AS group_field,
  any_active_flg, {', '.join(_nan(c) + ' AS ' + c for m in _UPLOAD_RATIOS for c in (m + '_num', m + '_den'))},
  {_nan('session_mean')} AS session_mean, bakets
FROM unit_upload"""
