"""From cohort rows to the per-user unit table.

One group-by over the cohort, keyed by the user (and the request key columns when several
requests are analysed together). Every aggregate is algebraic (max, sum, count), so Spark
aggregates partially before the shuffle: a test device holding a tenth of all rows, or the
merged NULL user, reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.functions.hashing import DEFAULT_BUCKETS, bucket_of
from splitlens.functions.metrics import (CONVERSION_COUNTERS, DEFAULT_METRICS, LINEARISED_SUFFIX,
                                         MetricSet, default_metric_set)
from splitlens.functions.stats import exact_part, rest_part, whole
from splitlens.operators.cohort import user_key
from splitlens.sources.scratch import write_once


_COMBINE = {"max": F.max, "sum": F.sum}


def _flag(c: Column) -> Column:
    return (c > 0).cast("int")


def _money(name: str, c: Column) -> list[tuple[str, Column, str]]:
    """Money in two parts, whose sums do not depend on the order in which partitions meet."""
    return [(name, exact_part(c), "sum"), (name + "_rest", rest_part(c), "sum")]


def row_inputs(metrics: Sequence[str] = DEFAULT_METRICS) -> list[tuple[str, Column, str]]:
    """(name, value of a row, how rows combine: ``max`` or ``sum``) for the metrics' inputs."""
    wanted = set(metrics)
    out = [("any_active_flg", _flag(F.col("any_active")), "max")]
    for c in CONVERSION_COUNTERS:
        if c in wanted or (c == "complete_purchase" and "arppu" in wanted):
            out.append((f"_{c}_any", _flag(F.col(c)), "max"))
    if wanted & {"arpu", "avg_check"}:
        out += _money("_revenue", F.col("revenue"))
    if "arppu" in wanted:
        out += _money("_revenue_paid", F.when(F.col("complete_purchase") > 0, F.col("revenue")))
    if "margin_per_user" in wanted:
        out += _money("_margin", F.col("margin"))
    if "avg_check" in wanted:
        out.append(("_purchases", F.col("complete_purchase"), "sum"))
    return out


def _partials(metrics: Sequence[str]) -> list[tuple[str, Column, str]]:
    """(name, aggregate over rows, how partial results combine) for the metrics' inputs."""
    return [(name, _COMBINE[how](value), how) for name, value, how in row_inputs(metrics)]


def _projection(metrics: Sequence[str]) -> list[Column]:
    """Name the num/den columns from combined partials.

    Conversion metric c: num = 1.0 if some row has c > 0, den = the activity flag. Money:
    arpu = sum(revenue) / active, arppu = sum(revenue on purchase rows) / purchased,
    margin_per_user = sum(margin) / active, avg_check = sum(revenue) / sum(purchases).
    NULL money is skipped and an empty sum is 0.
    """
    def money(name):
        return whole(F.col(name), F.col(name + "_rest"))

    def flag(name):
        return F.col(name).cast("double")

    active = F.col("any_active_flg").cast("double")
    proj = [F.col("any_active_flg").cast("int").alias("any_active_flg")]
    for m in metrics:
        if m in CONVERSION_COUNTERS:
            num, den = flag(f"_{m}_any"), active
        elif m == "arpu":
            num, den = money("_revenue"), active
        elif m == "arppu":
            num, den = money("_revenue_paid"), flag("_complete_purchase_any")
        elif m == "margin_per_user":
            num, den = money("_margin"), active
        elif m == "avg_check":
            num, den = money("_revenue"), F.col("_purchases").cast("double")
        else:
            raise ValueError(f"unknown default metric {m}")
        proj += [num.alias(f"{m}_num"), den.alias(f"{m}_den")]
    return proj


def project_metrics(metrics: Sequence[str] = DEFAULT_METRICS) -> list[Column]:
    """The metrics' num and den columns, computed from combined partial columns."""
    return _projection(metrics)


def partial_units(cohort: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = DEFAULT_METRICS) -> DataFrame:
    """Cohort rows aggregated per (keys, user, arm).

    Every buffer is fixed-width, so Spark hash-aggregates and combines map-side before the
    shuffle; a hot user reaches the shuffle as one row per arm and map task.
    """
    return cohort.groupBy(*keys, user_key().alias("user_pseudo_id"), "arm").agg(
        *[agg.alias(name) for name, agg, _ in _partials(metrics)])


def combine_units(partials: DataFrame, keys: Sequence[str] = (), os_col: Column | None = None,
                  metrics: Sequence[str] = DEFAULT_METRICS) -> DataFrame:
    """Units from per-(keys, user, arm) partials: one row per (keys, user).

    ``group_field`` is the greatest arm of the user in binary string order, '' if all are NULL.
    Only this step takes a maximum of strings (a sort-based aggregate), and its input has about
    one row per user, not per activity row. The partials are dealt by user first; else Spark may
    merge both groupings into one that sorts all activity rows.
    """
    parts = _partials(metrics)
    grouped = partials.repartition(*keys, "user_pseudo_id").groupBy(*keys, "user_pseudo_id").agg(
        F.coalesce(F.max("arm"), F.lit("")).alias("group_field"),
        *[_COMBINE[how](name).alias(name) for name, _, how in parts])
    return grouped.select(*keys, "user_pseudo_id", *_os_column(keys, os_col), "group_field", *_projection(metrics))


def _os_column(keys: Sequence[str], os_col: Column | None) -> list[Column]:
    """The ``os`` column of units; none is added when the platform is itself a key."""
    if "os" in keys:
        return []
    return [(os_col if os_col is not None else F.lit(None).cast("string")).alias("os")]


def rollup_units(cohort: DataFrame, keys: Sequence[str] = (), os_col: Column | None = None,
                 metrics: Sequence[str] = DEFAULT_METRICS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, user) of cohort rows carrying an ``arm`` column.

    ``group_field`` is the greatest arm (binary string order) of the user's rows, '' if all are
    NULL. NULL user ids merge into ''. ``os`` is ``os_col`` (the request's platform). ``carry``
    names columns that are constant within a key (such as the request's toggle); they are kept
    as grouping columns.
    """
    group = [*keys, *carry]
    return combine_units(partial_units(cohort, group, metrics), group, os_col, metrics)


def global_means(units: DataFrame, metrics: MetricSet, keys: Sequence[str] = ()) -> DataFrame:
    """Per key: mean of each num and den over all units, each over its non-NULL values."""
    aggs = []
    for r in metrics.ratios:
        aggs += [F.avg(r.num).alias(f"_mn_{r.name}"), F.avg(r.den).alias(f"_md_{r.name}")]
    return units.groupBy(*keys, *_const_key(keys)).agg(*aggs)


def _const_key(keys: Sequence[str]) -> list[Column]:
    return [] if keys else [F.lit(0).alias("_all")]


def linearised_value(num: Column, den: Column, mean_num: Column, mean_den: Column) -> Column:
    """First-order (delta-method) linearisation of num/den around R = mean_num / mean_den.

    R + (num - R * den) / mean_den; its mean over all units equals R. NULL if any input is NULL
    or mean_den is 0.
    """
    r = F.try_divide(mean_num, mean_den)
    return r + F.try_divide(num - r * den, mean_den)


def add_linearised(units: DataFrame, metrics: MetricSet, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``<m>_num_tailor_mean`` for every ratio metric, using means over all units of the key.

    The units are written down first, as both the means and the result read them.
    """
    ratios = [r for r in metrics.ratios if r.mean is None]
    if not ratios:
        return units
    units = write_once(units, "units")
    means = global_means(units, MetricSet(tuple(ratios)), keys)
    if keys:
        joined = units.join(means, on=list(keys), how="left")
    else:
        joined = units.withColumn("_all", F.lit(0)).join(F.broadcast(means), on="_all", how="left").drop("_all")
    out = joined.select(
        *units.columns,
        *[linearised_value(F.col(r.num), F.col(r.den), F.col(f"_mn_{r.name}"), F.col(f"_md_{r.name}"))
          .alias(r.name + LINEARISED_SUFFIX) for r in ratios])
    return out


def assign_buckets(units: DataFrame, toggle: Column, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return units.withColumn("bakets", bucket_of(F.col("user_pseudo_id"), toggle, buckets))


def prepare_units(cohort: DataFrame, toggle: Column, os_col: Column, keys: Sequence[str] = (),
                  metrics: Sequence[str] = DEFAULT_METRICS, linearise: bool = True,
                  buckets: int = DEFAULT_BUCKETS, carry: Sequence[str] = ()) -> DataFrame:
    """The full unit table: ids, arm, the metric num/den pairs, linearised columns and bucket.

    With ``linearise=False`` the linearised columns are left out; the analysis then linearises
    from bucket sums, which spares a second pass over the units.
    """
    units = rollup_units(cohort, keys, os_col, metrics, carry)
    units = assign_buckets(units, toggle, buckets)
    if linearise:
        units = add_linearised(units, default_metric_set().only(metrics), keys)
    return units
