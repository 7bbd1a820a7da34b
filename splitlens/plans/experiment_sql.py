"""Reference SQL (DuckDB dialect) stating what the experiment jobs return.

Each constant is a complete query over the tables registered as views under their names
(``experiments``, ``daily_activity``, ``unit_upload``, ``results_store``). They follow the
definitions literally - per-user linearised values, then bucket averages - where the Spark jobs
take the shorter road through bucket sums, so tests comparing the two check that rewrite.
The request is the valid request with the least id, as the jobs choose by default.
"""

from __future__ import annotations

from splitlens.functions.metrics import CONVERSION_COUNTERS, DEFAULT_METRICS

SIGNIFICANT = "Есть стат. значимая разница"
NOT_SIGNIFICANT = "Нет стат. значимой разницы"


def _round4(x: str) -> str:
    v = f"(({x}) * 10000.0)"
    return f"((CASE WHEN abs({v} - trunc({v})) = 0.5 THEN 2 * round({v} / 2) ELSE round({v}) END) / 10000.0)"


def _normal_p(z: str) -> str:
    """Two-sided normal tail: series for small |z|, continued fraction for the far tail."""
    x = f"(abs({z}) / sqrt(2.0))"
    series = (f"(1.0 - list_sum(list_transform(range(0, 200), lambda k: "
              f"exp(-{x} * {x} + (2 * k + 1) * ln(greatest({x}, 1e-300)) - lgamma(k + 1.5)))))")
    cf = (f"(exp(-{x} * {x}) / sqrt(pi()) / list_reduce(list_prepend({x}, "
          f"list_transform(range(120, 0, -1), lambda k: k::DOUBLE)), lambda acc, k: {x} + (k / 2) / acc))")
    return f"(CASE WHEN {z} IS NULL THEN NULL WHEN {z} = 0 THEN 1.0 WHEN {x} < 2.5 THEN {series} ELSE {cf} END)"


def _student_p(t: str, nu: str) -> str:
    """Two-sided Student tail: closed series of the CDF, or the incomplete-beta series far out."""
    c = f"({nu} / ({nu} + {t} * {t}))"
    s = f"(abs({t}) / sqrt({nu} + {t} * {t}))"
    even = (f"(1.0 - {s} * coalesce(list_sum(list_transform(range(0, ({nu} // 2)::BIGINT), lambda k: "
            f"exp(k * ln({c}) + lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5)))), 0))")
    odd = (f"(1.0 - (2 / pi()) * (atan(abs({t}) / sqrt({nu})) + {s} * coalesce(list_sum(list_transform("
           f"range(0, (({nu} - 1) // 2)::BIGINT), lambda k: exp((k + 0.5) * ln({c}) + lgamma(k + 1) + lgamma(1.5) "
           f"- lgamma(k + 1.5)))), 0)))")
    closed = f"(CASE WHEN {nu} % 2 = 0 THEN {even} ELSE {odd} END)"
    a = f"({nu} / 2.0)"
    pre = (f"({a} * ln({c}) + 0.5 * ln({t} * {t} / ({nu} + {t} * {t})) - ln({a}) "
           f"- (lgamma({a}) + lgamma(0.5) - lgamma({a} + 0.5)))")
    direct = (f"list_sum(list_transform(range(0, 4000), lambda n: exp({pre} + lgamma({a} + 0.5 + n) "
              f"- lgamma({a} + 0.5) - lgamma({a} + 1 + n) + lgamma({a} + 1) + n * ln({c}))))")
    return (f"(CASE WHEN {t} IS NULL OR {nu} IS NULL OR {nu} <= 0 THEN NULL WHEN {t} = 0 THEN 1.0 "
            f"WHEN {closed} > 1e-3 THEN {closed} ELSE {direct} END)")


def _reason(prefix: str = "") -> str:
    p = prefix
    date_ok = (lambda c: f"(regexp_full_match({p}{c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               f"AND try_strptime({p}{c}, '%Y-%m-%d') IS NOT NULL)")
    return (f"CASE WHEN {p}exp_os IS NULL OR {p}exp_os NOT IN ('iOS', 'Android') THEN 'bad_os' "
            f"WHEN coalesce({p}exp_toggle, '') = '' OR coalesce({p}exp_name, '') = '' THEN 'empty_field' "
            f"WHEN {p}start_date IS NULL OR {p}end_date IS NULL THEN 'missing_date' "
            f"WHEN NOT ({date_ok('start_date')} AND {date_ok('end_date')}) THEN 'bad_date' "
            f"WHEN try_cast({p}start_date AS DATE) > try_cast({p}end_date AS DATE) THEN 'reversed_period' END")


VALIDATE_EXPERIMENT_SPECS_SQL = f"""
SELECT exp_id, ({_reason()}) IS NULL AS valid, {_reason()} AS reason FROM experiments
"""

VALID_REQUESTS_CTE = f"""
valid_req AS (
  SELECT *, try_cast(start_date AS DATE) AS d0, try_cast(end_date AS DATE) AS d1
  FROM experiments WHERE ({_reason()}) IS NULL
)"""

REQUEST_CTE = VALID_REQUESTS_CTE + """,
req AS (SELECT * FROM valid_req ORDER BY exp_id LIMIT 1)"""


def _cohort_cte(req: str = "req", keyed: bool = False, extra: str = "") -> str:
    key = "r.exp_id, r.exp_toggle, r.exp_os, r.exp_name, r.start_date, r.end_date, r.test_params, " if keyed else ""
    key += extra
    return f"""
cohort AS (
  SELECT {key}a.*, list_filter(a.ab_tests, lambda x: x.toggle = r.exp_toggle)[1].arm AS arm
  FROM daily_activity a JOIN {req} r
    ON a.platform_detailed = r.exp_os
   AND CAST(a.event_date AS DATE) BETWEEN r.d0 AND r.d1
   AND len(list_filter(a.ab_tests, lambda x: x.toggle = r.exp_toggle)) > 0
  WHERE a.brand_name = 'LO' AND a.any_active = 1
)"""


def _units_cte(keys: str = "", toggle: str = "(SELECT exp_toggle FROM req)", metrics=DEFAULT_METRICS) -> str:
    k = f"{keys}, " if keys else ""
    flags = ",\n    ".join(
        f"max(CASE WHEN {c} > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS {c}_num" for c in CONVERSION_COUNTERS)
    return f"""
units_raw AS (
  SELECT {k}coalesce(user_pseudo_id, '') AS user_pseudo_id, coalesce(max(arm), '') AS group_field,
    max(CASE WHEN any_active > 0 THEN 1 ELSE 0 END) AS any_active_flg,
    {flags},
    coalesce(sum(revenue::DECIMAL(38, 9))::DOUBLE, 0) AS revenue_sum,
    coalesce(sum(CASE WHEN complete_purchase > 0 THEN revenue END::DECIMAL(38, 9))::DOUBLE, 0) AS revenue_paid,
    coalesce(sum(margin::DECIMAL(38, 9))::DOUBLE, 0) AS margin_sum,
    sum(complete_purchase)::DOUBLE AS purchases,
    max(exp_toggle_) AS toggle_
  FROM (SELECT *, {toggle} AS exp_toggle_ FROM cohort) GROUP BY {k}coalesce(user_pseudo_id, '')
),
units AS (
  SELECT *, (('0x' || substr(md5(user_pseudo_id || toggle_), 1, 8))::UBIGINT % 200)::INTEGER AS bakets
  FROM units_raw
),
ulong AS (
{_unpivot_default(keys, metrics)}
)"""


def _unpivot_default(keys: str, metrics) -> str:
    k = f"{keys}, " if keys else ""
    parts = []
    for i, m in enumerate(DEFAULT_METRICS):
        if m not in metrics:
            continue
        if m in CONVERSION_COUNTERS:
            num, den = f"{m}_num", "any_active_flg::DOUBLE"
        elif m == "arpu":
            num, den = "revenue_sum", "any_active_flg::DOUBLE"
        elif m == "arppu":
            num, den = "revenue_paid", "complete_purchase_num"
        elif m == "margin_per_user":
            num, den = "margin_sum", "any_active_flg::DOUBLE"
        else:
            num, den = "revenue_sum", "purchases"
        parts.append(f"  SELECT {k}user_pseudo_id, group_field, bakets, '{m}' AS metric_name, {i} AS ord, "
                     f"'ratio' AS kind, {num} AS num, {den} AS den, NULL::DOUBLE AS mean_value FROM units")
    return "\n  UNION ALL\n".join(parts)


def analysis_ctes(keys: str = "") -> str:
    """CTEs from ``ulong`` (keys, user, group_field, bakets, metric_name, ord, kind, num, den,
    mean_value) to ``long_results``, ``wide_results`` and ``arm_stats``."""
    k = f"{keys}, " if keys else ""
    on_k = " AND ".join([f"t.{c.strip()} = c.{c.strip()}" for c in keys.split(",")]) + " AND " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    tk = ", ".join(f"t.{c.strip()}" for c in keys.split(",")) + ", " if keys else ""
    using_k = f"{keys}, " if keys else ""
    return f"""
glob_means AS (
  SELECT {k}metric_name, avg(num) AS mean_num, avg(den) AS mean_den FROM ulong WHERE kind = 'ratio'
  GROUP BY {k}metric_name
),
lin AS (
  SELECT l.*, CASE WHEN l.kind = 'ratio' THEN
      g.mean_num / NULLIF(g.mean_den, 0) + (l.num - g.mean_num / NULLIF(g.mean_den, 0) * l.den) / NULLIF(g.mean_den, 0)
    ELSE l.mean_value END AS value
  FROM ulong l LEFT JOIN glob_means g USING ({using_k}metric_name)
),
arm_stats AS (
  SELECT {k}group_field, metric_name, ord, kind, count(*) AS sample_size,
         coalesce(sum(num::DECIMAL(38, 9))::DOUBLE, 0) AS num_total,
         coalesce(sum(den::DECIMAL(38, 9))::DOUBLE, 0) AS den_total
  FROM ulong GROUP BY {k}group_field, metric_name, ord, kind
),
bucket_means AS (
  SELECT {k}group_field, bakets, metric_name, avg(value) AS bucket_mean, count(value) AS users
  FROM lin WHERE bakets IS NOT NULL AND value IS NOT NULL GROUP BY {k}group_field, bakets, metric_name
),
bucket_summary AS (
  SELECT {k}group_field, metric_name, count(*) AS buckets, avg(bucket_mean) AS mu,
         coalesce(var_samp(bucket_mean), 0) AS s2
  FROM bucket_means GROUP BY {k}group_field, metric_name
),
arm_summary AS (
  SELECT a.*, coalesce(b.buckets, 0) AS buckets, b.mu, b.s2,
         {_round4('a.num_total / NULLIF(a.den_total, 0)')} AS ratio_estimate,
         {_round4('b.mu')} AS mean_estimate,
         CASE WHEN a.group_field = '0' THEN 'control' WHEN a.group_field > '0' THEN 'treatment'
              ELSE 'ignored' END AS role
  FROM arm_stats a LEFT JOIN bucket_summary b USING ({using_k}group_field, metric_name)
),
pairs AS (
  SELECT {tk}'0 vs ' || t.group_field AS groups, t.metric_name, t.ord, t.kind,
         c.sample_size AS control_sample_size, t.sample_size AS test_sample_size,
         c.num_total AS x0, c.den_total AS n0, t.num_total AS x1, t.den_total AS n1,
         c.ratio_estimate AS c_ratio, t.ratio_estimate AS t_ratio,
         c.mean_estimate AS c_mean, t.mean_estimate AS t_mean,
         c.buckets AS k0, t.buckets AS k1, c.mu AS mu0, t.mu AS mu1, c.s2 AS v0, t.s2 AS v1
  FROM arm_summary t JOIN arm_summary c ON {on_k}t.metric_name = c.metric_name
  WHERE t.role = 'treatment' AND c.role = 'control'
),
zq AS (
  SELECT *, (x0 + x1) / NULLIF(n0 + n1, 0) AS q FROM pairs WHERE kind = 'ratio'
),
ztest AS (
  SELECT *, x0 < n0 AND x1 < n1 AS eligible,
    CASE WHEN x0 < n0 AND x1 < n1 AND q * (1 - q) * (1 / NULLIF(n0, 0) + 1 / NULLIF(n1, 0)) > 0
         THEN (x0 / n0 - x1 / n1) / sqrt(q * (1 - q) * (1 / n0 + 1 / n1)) END AS z
  FROM zq
),
ztest_p AS (SELECT *, {_normal_p('z')} AS p_value FROM ztest),
tt AS (
  SELECT *, CASE WHEN k0 > 0 AND k1 > 0 THEN k0 + k1 - 2 END AS dof,
    CASE WHEN k0 > 0 AND k1 > 0 AND k0 + k1 - 2 > 0 THEN ((k0 - 1) * v0 + (k1 - 1) * v1) / (k0 + k1 - 2) END AS sp2
  FROM pairs
),
tt1 AS (
  SELECT *, sp2 <= 1e-24 * greatest(abs(mu0), abs(mu1)) ** 2 AS flat,
         abs(mu0 - mu1) <= 1e-12 * greatest(abs(mu0), abs(mu1)) AS same_mean FROM tt
),
tt2 AS (
  SELECT *, CASE WHEN NOT flat THEN (mu0 - mu1) / sqrt(sp2 * (1.0 / k0 + 1.0 / k1)) END AS t FROM tt1
),
ttest_p AS (
  SELECT *, CASE WHEN dof IS NULL OR dof <= 0 THEN NULL
                 WHEN flat THEN CASE WHEN same_mean THEN NULL ELSE 0.0 END
                 ELSE {_student_p('t', 'dof::DOUBLE')} END AS p_value
  FROM tt2
),
long_results AS (
  SELECT {k}groups, metric_name, 'proportion' AS metric_type, control_sample_size, test_sample_size,
         c_ratio AS control, t_ratio AS test, p_value FROM ztest_p
  UNION ALL
  SELECT {k}groups, metric_name, 'mean' AS metric_type, control_sample_size, test_sample_size,
         c_mean AS control, t_mean AS test, p_value FROM ttest_p
),
wide0 AS (
  SELECT {tk}t.groups, t.metric_name, z.control_sample_size, z.test_sample_size,
    CASE WHEN z.x0 = 0 AND z.n0 = 0 THEN t.c_mean ELSE z.c_ratio END AS control,
    CASE WHEN z.x1 = 0 AND z.n1 = 0 THEN t.t_mean ELSE z.t_ratio END AS test,
    t.p_value AS p_value_ttest, z.p_value AS p_value_ztest
  FROM ttest_p t JOIN ztest_p z ON {on_k.replace('c.', 'z.')}t.groups = z.groups AND t.metric_name = z.metric_name
),
wide1 AS (
  SELECT *, count(*) OVER ({part}) AS m,
    row_number() OVER ({part} ORDER BY p_value_ttest NULLS LAST, groups, metric_name) AS jt,
    row_number() OVER ({part} ORDER BY p_value_ztest NULLS LAST, groups, metric_name) AS jz
  FROM wide0
),
wide2 AS (
  SELECT *,
    CASE WHEN p_value_ttest IS NOT NULL THEN least(1.0, max((m - jt + 1) * p_value_ttest) OVER (
      {part} ORDER BY p_value_ttest NULLS LAST, groups, metric_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END
      AS p_value_ttest_corrected,
    CASE WHEN p_value_ztest IS NOT NULL THEN least(1.0, max((m - jz + 1) * p_value_ztest) OVER (
      {part} ORDER BY p_value_ztest NULLS LAST, groups, metric_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END
      AS p_value_ztest_corrected
  FROM wide1
),
wide_results AS (
  SELECT {k}groups, metric_name, control_sample_size, test_sample_size, control, test,
    p_value_ttest, p_value_ttest_corrected,
    CASE WHEN p_value_ttest_corrected <= 0.05 THEN 1 ELSE 0 END AS significance_ttest,
    p_value_ztest, p_value_ztest_corrected,
    CASE WHEN p_value_ztest_corrected <= 0.05 THEN 1 ELSE 0 END AS significance_ztest
  FROM wide2
)"""


REPORT_BODY = f"""groups, metric_name, control_sample_size, test_sample_size, test, control,
  test - control AS diff_abs, (test - control) / NULLIF(control, 0) * 100 AS diff_rel,
  p_value_ztest_corrected, significance_ztest, p_value_ttest_corrected, significance_ttest,
  CASE WHEN significance_ttest = 1 THEN '{SIGNIFICANT}' ELSE '{NOT_SIGNIFICANT}' END AS significance_text"""

_SINGLE = "WITH " + REQUEST_CTE + "," + _cohort_cte() + "," + _units_cte() + "," + analysis_ctes()

EXPERIMENT_REPORT_SQL = _SINGLE + f"""
SELECT r.start_date || ' - ' || r.end_date AS period, r.exp_os AS os, r.exp_name AS toggle,
  r.test_params AS params, {REPORT_BODY}
FROM wide_results, req r
"""

EXPERIMENT_LONG_RESULTS_SQL = _SINGLE + "\nSELECT * FROM long_results"
EXPERIMENT_WIDE_RESULTS_SQL = _SINGLE + "\nSELECT * FROM wide_results"

_ACTIVITY_COLS = ("user_pseudo_id, event_date, platform_detailed, brand_name, ab_tests, any_active, "
                  + ", ".join(CONVERSION_COUNTERS) + ", revenue, margin, loaded_at")

FILTER_DATE_RANGE_SQL = f"""WITH {REQUEST_CTE}
SELECT {_ACTIVITY_COLS} FROM daily_activity, req
WHERE CAST(event_date AS DATE) BETWEEN req.d0 AND req.d1"""

FILTER_SEGMENT_SQL = f"""WITH {REQUEST_CTE}
SELECT {_ACTIVITY_COLS} FROM daily_activity, req
WHERE platform_detailed = req.exp_os AND brand_name = 'LO'"""

FILTER_EXPOSED_SQL = f"""WITH {REQUEST_CTE}
SELECT {_ACTIVITY_COLS} FROM daily_activity, req
WHERE len(list_filter(ab_tests, lambda x: x.toggle = req.exp_toggle)) > 0"""

FILTER_ACTIVE_SQL = f"SELECT {_ACTIVITY_COLS} FROM daily_activity WHERE any_active = 1"

COHORT_ROWS_SQL = "WITH " + REQUEST_CTE + "," + _cohort_cte() + f"\nSELECT {_ACTIVITY_COLS} FROM cohort"

EXTRACT_ARM_SQL = f"""WITH {REQUEST_CTE}
SELECT user_pseudo_id, event_date, loaded_at,
  list_filter(ab_tests, lambda x: x.toggle = req.exp_toggle)[1].arm AS arm
FROM daily_activity, req"""

_UNITS_ONLY = "WITH " + REQUEST_CTE + "," + _cohort_cte() + "," + _units_cte()

ROLLUP_UNITS_SQL = _UNITS_ONLY + "\nSELECT user_pseudo_id, (SELECT exp_os FROM req) AS os, group_field FROM units"

USER_CONVERSION_FLAGS_SQL = _UNITS_ONLY + (
    "\nSELECT user_pseudo_id, any_active_flg, " + ", ".join(f"{c}_num" for c in CONVERSION_COUNTERS)
    + " FROM units")

USER_MONEY_METRICS_SQL = _UNITS_ONLY + """
SELECT user_pseudo_id, revenue_sum AS arpu_num, revenue_paid AS arppu_num, complete_purchase_num AS arppu_den,
  margin_sum AS margin_per_user_num, revenue_sum AS avg_check_num, purchases AS avg_check_den FROM units"""

ASSIGN_BUCKETS_SQL = _UNITS_ONLY + "\nSELECT user_pseudo_id, bakets FROM units"

BUCKET_SIZES_SQL = _UNITS_ONLY + (
    "\nSELECT group_field, bakets, count(DISTINCT user_pseudo_id) AS users FROM units GROUP BY ALL")

LINEARIZE_RATIOS_SQL = _SINGLE + "\nSELECT user_pseudo_id, metric_name, num, den, value FROM lin"

ARM_ROLES_SQL = _UNITS_ONLY + """
SELECT DISTINCT group_field, CASE WHEN group_field = '0' THEN 'control' WHEN group_field > '0' THEN 'treatment'
  ELSE 'ignored' END AS role FROM units"""

TREATMENT_ARMS_SQL = _UNITS_ONLY + """
SELECT arm, row_number() OVER (ORDER BY arm)::INTEGER AS position
FROM (SELECT DISTINCT group_field AS arm FROM units WHERE group_field > '0')"""

ARM_SAMPLE_SIZES_SQL = _UNITS_ONLY + """
SELECT group_field, count(*) AS sample_size FROM units WHERE group_field >= '0' GROUP BY group_field"""

ARM_TOTALS_SQL = _SINGLE + "\nSELECT group_field, metric_name, num_total, den_total FROM arm_stats"
ARM_RATIOS_SQL = _SINGLE + "\nSELECT group_field, metric_name, ratio_estimate AS estimate FROM arm_summary"
BUCKET_MEANS_SQL = _SINGLE + "\nSELECT group_field, bakets, metric_name, bucket_mean, users FROM bucket_means"
MEAN_OF_BUCKET_MEANS_SQL = _SINGLE + f"""
SELECT group_field, metric_name, buckets, {_round4('mu')} AS estimate FROM bucket_summary"""
PAIR_WITH_CONTROL_SQL = _SINGLE + """
SELECT groups, metric_name, control_sample_size, test_sample_size, x0 AS control_num, n0 AS control_den,
  x1 AS test_num, n1 AS test_den FROM pairs WHERE kind = 'ratio'"""
ZTEST_ELIGIBILITY_SQL = _SINGLE + "\nSELECT groups, metric_name, eligible FROM ztest"
PROPORTION_ZTEST_SQL = _SINGLE + "\nSELECT groups, metric_name, z, p_value FROM ztest_p"
BUCKET_TTEST_SQL = _SINGLE + "\nSELECT groups, metric_name, dof::BIGINT AS dof, t, p_value FROM ttest_p"
HOLM_TTEST_SQL = _SINGLE + """
SELECT groups, metric_name, p_value_ttest, p_value_ttest_corrected, significance_ttest FROM wide_results"""
HOLM_ZTEST_SQL = _SINGLE + """
SELECT groups, metric_name, p_value_ztest, p_value_ztest_corrected, significance_ztest FROM wide_results"""
ARM_BUCKET_COVERAGE_SQL = _UNITS_ONLY + """
SELECT group_field, sum(users) AS units, count(*) AS buckets, min(users) AS min_bucket_users,
  max(users) AS max_bucket_users
FROM (SELECT group_field, bakets, count(*) AS users FROM units WHERE group_field >= '0' GROUP BY ALL)
GROUP BY group_field"""
EXPERIMENT_ARM_SUMMARY_SQL = _SINGLE + """
SELECT group_field, metric_name, role, sample_size, num_total, den_total, ratio_estimate, mean_estimate,
  buckets::BIGINT AS buckets FROM arm_summary WHERE role <> 'ignored'"""


def _report_for_os(os_: str) -> str:
    req = (VALID_REQUESTS_CTE + f""",
req AS (SELECT * REPLACE ('{os_}' AS exp_os) FROM valid_req ORDER BY exp_id LIMIT 1)""")
    body = "WITH " + req + "," + _cohort_cte() + "," + _units_cte() + "," + analysis_ctes()
    return body + f"""
SELECT r.start_date || ' - ' || r.end_date AS period, r.exp_os AS os, r.exp_name AS toggle,
  r.test_params AS params, {REPORT_BODY}
FROM wide_results, req r"""


REPORT_BY_OS_SQL = f"SELECT * FROM ({_report_for_os('iOS')}) UNION ALL SELECT * FROM ({_report_for_os('Android')})"

CUMULATIVE_DAILY_RESULTS_SQL = ("WITH " + REQUEST_CTE + """,
req_days AS (
  SELECT r.* REPLACE (CAST(gs.d AS DATE) AS d1), CAST(gs.d AS DATE) AS end_day
  FROM req r, generate_series(CAST(r.d0 AS TIMESTAMP), CAST(r.d1 AS TIMESTAMP), INTERVAL 1 DAY) gs(d)
),""" + _cohort_cte("req_days", keyed=True, extra="r.end_day, ") + "," + _units_cte("end_day", toggle="exp_toggle")
    + "," + analysis_ctes("end_day") + "\nSELECT * FROM wide_results")

SCAN_DAILY_ACTIVITY_SQL = f"SELECT {_ACTIVITY_COLS} FROM daily_activity"
