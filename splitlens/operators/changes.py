"""Arm totals over time from what each user's new rows change.

When rows of a user arrive, the user's old contribution leaves its arm and the new one enters the arm the
user now belongs to. Sums over all arms at any step are running sums of these changes, so a user counts
once per step with new rows, not once per later step. Sums are decimal, so what leaves is exactly what came.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.metrics import DEFAULT_METRICS
from splitlens.functions.stats import exact_part, rest_part, whole
from splitlens.operators.units import partial_units, project_metrics, row_inputs

SUMS = ("n", "sn", "snr", "sd", "sdr")


def user_changes(cohort: DataFrame, step: str, metrics: Sequence[str] = DEFAULT_METRICS, keys: Sequence[str] = ()) -> DataFrame:
    """What changes at each step with rows of a user, from rows with ``arm``; see ``changes_of_partials``."""
    return changes_of_partials(partial_units(cohort, [*keys, step], metrics), step, metrics, keys)


def changes_of_partials(partials: DataFrame, step: str, metrics: Sequence[str] = DEFAULT_METRICS, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, step, user_pseudo_id, group_field, now, before`` from partial units per step.

    ``now`` holds each metric's num and den over all rows so far, ``before`` those of the user's step before.
    A user who stays in an arm has one row per step. One who moves has two: the new arm has no ``before``, the
    old one no ``now``.
    """
    combine = {"max": F.max, "sum": F.sum}
    columns = [(name, how) for name, _, how in row_inputs(metrics)]
    # Dealt and sorted once for both the grouping and the windows.
    steps = partials.repartition(*keys, "user_pseudo_id").groupBy(*keys, "user_pseudo_id", step).agg(
        F.max("arm").alias("arm"), *[combine[how](name).alias(name) for name, how in columns])
    user = [*keys, step, "user_pseudo_id"]
    order = Window.partitionBy(*keys, "user_pseudo_id").orderBy(step)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(*user, F.coalesce(F.max("arm").over(so_far), F.lit("")).alias("arm"),
                           *[combine[how](name).over(so_far).alias(name) for name, how in columns])
    values = F.array(*[F.struct(F.col(f"{m}_num").alias("num"), F.col(f"{m}_den").alias("den")) for m in metrics])
    units = running.select(*user, "arm", *project_metrics(metrics)).select(*user, "arm", values.alias("now"))
    both = units.withColumns({"old_arm": F.lag("arm").over(order), "before": F.lag("now").over(order)})

    def entry(arm: str, now: Column, before: Column) -> Column:
        return F.struct(F.col(arm).alias("group_field"), now.alias("now"), before.alias("before"))

    now, before, none = F.col("now"), F.col("before"), F.lit(None).cast(units.schema["now"].dataType)
    moved = F.array(entry("arm", now, none), entry("old_arm", none, before))
    entries = F.when(F.col("arm") != F.col("old_arm"), moved).otherwise(F.array(entry("arm", now, before)))
    return both.select(*user, F.inline(entries))


def summed_changes(changes: DataFrame, keys: Sequence[str], metrics: Sequence[str] = DEFAULT_METRICS, products: bool = False) -> DataFrame:
    """Per (keys, metric): changes of the number of users and of the sums of num and den, in two parts each.

    With ``products`` also of num * num, num * den and den * den, from which variances follow. Metrics that a
    user's new rows leave as they were are dropped before anything is summed.
    """
    long = changes.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.lit(i).alias("ord"), F.col("now")[i].alias("now"), F.col("before")[i].alias("before"))
        for i, m in enumerate(metrics)]))).filter(~F.col("now").eqNullSafe(F.col("before")))

    def narrow(c: Column) -> Column:
        """The exact part, which has 18 digits before the point, in a type whose differences keep all places."""
        return exact_part(c).cast("decimal(28,9)")

    def change(value: Callable[[Column, Column], Column], part: Callable[[Column], Column]) -> Column:
        new, old = (F.coalesce(part(value(F.col(f"{at}.num"), F.col(f"{at}.den"))), F.lit(0)) for at in ("now", "before"))
        return F.sum(new - old)

    summed = {"sn": lambda num, den: num, "sd": lambda num, den: den}
    if products:
        summed |= {"snn": lambda num, den: num * num, "snd": lambda num, den: num * den, "sdd": lambda num, den: den * den}
    users = F.col("now").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")
    return long.groupBy(*keys, "metric_name", "ord").agg(
        F.sum(users).alias("n"), *[change(value, part).cast(kind).alias(name + end) for name, value in summed.items()
                                   for part, kind, end in ((narrow, "decimal(38,9)", ""), (rest_part, "double", "r"))])


def running_totals(sums: DataFrame, step: str, keys: Sequence[str], steps: Column) -> DataFrame:
    """Totals of each (keys, metric) at every one of ``steps``, an array, from the first change on.

    Rows are few: one per step with changes, arm and metric. Keys without users have none.
    """
    order = Window.partitionBy(*keys, "metric_name", "ord").orderBy(step)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = [c for c in sums.columns if c not in (step, *keys, "metric_name", "ord")]
    totals = sums.select(step, *keys, "metric_name", "ord", *[F.sum(c).over(so_far).alias(c) for c in summed],
                         F.lead(step).over(order).alias("_until"))
    lasting = F.filter(steps, lambda x: (x >= F.col(step)) & (F.col("_until").isNull() | (x < F.col("_until"))))
    return totals.filter(F.col("n") > 0).withColumn(step, F.explode(lasting)).drop("_until")


def as_bucket_sums(totals: DataFrame) -> DataFrame:
    """Totals per bucket in the columns that an ``Analysis`` computes from units; num and den are never NULL here."""
    n, null = F.col("n"), F.lit(None).cast("double")
    added = {"kind": F.lit("ratio"), "lin": F.lit(True), "cn": n, "cd": n, "cb": n, "sbn": whole(F.col("sn"), F.col("snr")),
             "sbd": whole(F.col("sd"), F.col("sdr")), "sm": null, "cm": F.lit(0).cast("long")}
    return totals.withColumns(added)
