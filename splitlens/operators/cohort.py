"""Selecting a request's analysed activity.

All filters keep rows unchanged and with their multiplicity. The date, platform, brand and
activity filters are plain comparisons with literals, so they reach the Parquet scan as pushed
filters; only the assignment-list test runs after the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.spec import DEFAULT_BRAND, PLATFORMS, ExperimentSpec, valid_requests


def _ts(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_period(start: _dt.date, end: _dt.date, ts: str = "event_date") -> Column:
    """Calendar day of ``ts`` within [start, end]: a half-open timestamp range for pushdown."""
    return (F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end + _dt.timedelta(days=1)))


def filter_date_range(activity: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    return activity.filter(in_period(start, end))


def filter_segment(activity: DataFrame, exp_os: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Rows of one platform and one brand, compared exactly (case and spaces matter)."""
    return activity.filter((F.col("platform_detailed") == F.lit(exp_os)) & (F.col("brand_name") == F.lit(brand)))


# The assignment tests use array functions without lambdas (field arrays, array_contains,
# array_position), so they compile into the scan's generated code.

def first_position(ab_tests: Column, toggle: Column) -> Column:
    """1-based position of the toggle's first assignment in the list; 0 when absent."""
    return F.array_position(ab_tests.getField("toggle"), toggle)


def is_exposed(ab_tests: Column, toggle: Column) -> Column:
    """The assignment list names the toggle; NULL and empty lists are not exposed."""
    return F.coalesce(F.array_contains(ab_tests.getField("toggle"), toggle), F.lit(False))


def arm_of(ab_tests: Column, toggle: Column) -> Column:
    """Arm of the first assignment (list order) for the toggle; NULL when there is none."""
    return F.get(ab_tests.getField("arm"), (first_position(ab_tests, toggle) - 1).cast("int"))


def filter_exposed(activity: DataFrame, toggle: str) -> DataFrame:
    return activity.filter(is_exposed(F.col("ab_tests"), F.lit(toggle)))


def filter_active(activity: DataFrame) -> DataFrame:
    """Rows whose ``any_active`` is exactly 1 (0, 2 and NULL are dropped)."""
    return activity.filter(F.col("any_active") == 1)


def cohort_rows(activity: DataFrame, spec: ExperimentSpec, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Activity rows analysed for one request: in period, platform and brand, exposed, active."""
    spec = spec.validated()
    return filter_active(filter_exposed(filter_segment(filter_date_range(activity, spec.start, spec.end),
                                                       spec.exp_os, brand), spec.exp_toggle))


def extract_arm(activity: DataFrame, toggle: str) -> DataFrame:
    """Every activity row with the arm it records for ``toggle`` (NULL when absent)."""
    return activity.select("user_pseudo_id", "event_date", "loaded_at",
                           arm_of(F.col("ab_tests"), F.lit(toggle)).alias("arm"))


def user_key(c: str = "user_pseudo_id") -> Column:
    """User id as the analysis groups it: all NULL ids are one user, ''."""
    return F.coalesce(F.col(c), F.lit(""))


def request_cohorts(activity: DataFrame, experiments: DataFrame, brand: str = DEFAULT_BRAND,
                    platforms_from: str = "request") -> DataFrame:
    """Cohort rows of every valid request in one pass over the activity.

    Output: the activity rows joined with their request columns (``exp_id, exp_toggle,
    exp_name, exp_os, start_date, end_date, test_params``) and ``arm``, the row's arm for that
    request's toggle. A row exposed to several requests appears once per request.

    Each row's different toggles are exploded and joined to the requests on (toggle, platform);
    the arm is looked up only for rows that meet a request. The scan keeps only rows within the
    union of periods, on analysed platforms, of the brand, and active. Spark broadcasts the
    requests if they are few.
    """
    reqs = valid_requests(experiments).select(
        "exp_id", "exp_os", "exp_toggle", "exp_name", "start_date", "end_date", "test_params",
        "start", "end")
    first, last = reqs.agg(F.min("start"), F.max("end")).first()
    if first is None:
        empty = activity.limit(0).withColumn("arm", F.lit(None).cast("string"))
        for c in ("exp_id", "exp_toggle", "exp_name", "exp_os", "start_date", "end_date", "test_params"):
            empty = empty.withColumn(c, F.lit(None).cast("long" if c == "exp_id" else "string"))
        return empty
    pre = filter_active(activity.filter(in_period(first, last) & (F.col("brand_name") == F.lit(brand))))
    cond = [F.col("_toggle") == F.col("exp_toggle")]
    if platforms_from == "request":
        pre = pre.filter(F.col("platform_detailed").isin(*PLATFORMS))
        cond.append(F.col("platform_detailed") == F.col("exp_os"))
    # Taken apart before the explode, so once per row and not once per assignment.
    parts = pre.select("*", F.to_date("event_date").alias("_day"), F.col("ab_tests.toggle").alias("_toggles"), F.col("ab_tests.arm").alias("_arms"))
    exploded = parts.select("*", F.explode(F.array_distinct("_toggles")).alias("_toggle"))
    joined = exploded.join(reqs, on=cond, how="inner").filter((F.col("_day") >= F.col("start")) & (F.col("_day") <= F.col("end")))
    first = (F.array_position("_toggles", F.col("_toggle")) - 1).cast("int")
    return joined.withColumn("arm", F.get("_arms", first)).drop("_day", "_toggles", "_arms", "_toggle", "start", "end")
