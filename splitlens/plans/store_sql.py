"""Reference SQL (DuckDB dialect) for the results-store jobs."""

from __future__ import annotations

from splitlens.plans.batch_sql import ALL_EXPERIMENTS_REPORT_SQL
from splitlens.plans.experiment_sql import EXPERIMENT_REPORT_SQL, REQUEST_CTE

_STORE_COLS = ("period, os, toggle, params, groups, metric_name, control_sample_size, test_sample_size, test, "
               "control, diff_abs, diff_rel, p_value_ztest, significance_ztest, p_value_ttest, significance_ttest, "
               "significance_text")
_REPORT_AS_STORE = ("period, os, toggle, params, groups, metric_name, control_sample_size, test_sample_size, test, "
                    "control, diff_abs, diff_rel, p_value_ztest_corrected AS p_value_ztest, significance_ztest, "
                    "p_value_ttest_corrected AS p_value_ttest, significance_ttest, significance_text")

_KEEP = ("NOT coalesce(s.toggle = r.exp_name AND s.params = r.test_params AND s.os = r.exp_os, false)")

DELETE_RESULTS_SQL = f"""WITH {REQUEST_CTE}
SELECT s.* FROM results_store s, req r WHERE {_KEEP}"""

APPEND_RESULTS_SQL = f"""
SELECT {_STORE_COLS} FROM results_store
UNION ALL
SELECT {_REPORT_AS_STORE} FROM ({EXPERIMENT_REPORT_SQL})"""

REPLACE_RESULTS_STORE_SQL = f"""WITH rep AS ({EXPERIMENT_REPORT_SQL}), {REQUEST_CTE}
SELECT s.* FROM results_store s, req r WHERE {_KEEP} OR NOT EXISTS (SELECT 1 FROM rep)
UNION ALL
SELECT {_REPORT_AS_STORE} FROM rep"""

DEDUPE_RESULTS_STORE_SQL = "SELECT DISTINCT * FROM results_store"

SAVE_ALL_REPORTS_SQL = f"""WITH rep AS ({ALL_EXPERIMENTS_REPORT_SQL}),
last AS (SELECT toggle, params, os, max(exp_id) AS exp_id FROM rep GROUP BY ALL)
SELECT s.* FROM results_store s
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.toggle = s.toggle AND l.params = s.params AND l.os = s.os)
UNION ALL
SELECT {_REPORT_AS_STORE} FROM rep JOIN last USING (toggle, params, os, exp_id)"""

REPORT_VS_STORE_SQL = f"""WITH rep AS ({EXPERIMENT_REPORT_SQL}), {REQUEST_CTE},
stored AS (SELECT DISTINCT s.* FROM results_store s, req r
           WHERE s.toggle = r.exp_name AND s.params = r.test_params AND s.os = r.exp_os)
SELECT s.period AS stored_period, coalesce(s.groups, n.groups) AS groups,
  coalesce(s.metric_name, n.metric_name) AS metric_name, s.test AS stored_test, n.test AS new_test,
  s.p_value_ttest AS stored_p_value_ttest, n.p_value_ttest_corrected AS new_p_value_ttest_corrected
FROM stored s FULL OUTER JOIN rep n ON s.groups = n.groups AND s.metric_name = n.metric_name"""
