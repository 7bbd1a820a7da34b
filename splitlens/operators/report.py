"""Publishing: lift, labels and verdict text on top of the wide results."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.spec import ExperimentSpec

# Verdict texts of the published report: significant difference / no significant difference.
SIGNIFICANT_TEXT = "Есть стат. значимая разница"
NOT_SIGNIFICANT_TEXT = "Нет стат. значимой разницы"

REPORT_COLUMNS = ["period", "os", "toggle", "params", "groups", "metric_name", "control_sample_size",
                  "test_sample_size", "test", "control", "diff_abs", "diff_rel", "p_value_ztest_corrected",
                  "significance_ztest", "p_value_ttest_corrected", "significance_ttest", "significance_text"]


def significance_text(flag: Column, yes: str = SIGNIFICANT_TEXT, no: str = NOT_SIGNIFICANT_TEXT) -> Column:
    return F.when(flag == 1, F.lit(yes)).otherwise(F.lit(no))


def lift(wide: DataFrame) -> DataFrame:
    """diff_abs = test - control on the rounded estimates; diff_rel in percent of control."""
    diff = F.col("test") - F.col("control")
    return wide.withColumn("diff_abs", diff).withColumn(
        "diff_rel", F.try_divide(diff, F.col("control")) * F.lit(100.0))


def spec_labels(spec: ExperimentSpec) -> list[Column]:
    """Labels of one request: period text, platform, experiment name (stored as toggle), params."""
    return [F.lit(spec.period).alias("period"), F.lit(spec.exp_os).alias("os"),
            F.lit(spec.exp_name).alias("toggle"), F.lit(spec.test_params).alias("params")]


def label_columns() -> list[Column]:
    """Labels taken from request columns present on the rows."""
    return [F.concat(F.col("start_date"), F.lit(" - "), F.col("end_date")).alias("period"),
            F.col("exp_os").alias("os"), F.col("exp_name").alias("toggle"),
            F.col("test_params").alias("params")]


def _finish(df: DataFrame, keys: Sequence[str], labels: list[Column]) -> DataFrame:
    out = lift(df).withColumn("significance_text", significance_text(F.col("significance_ttest")))
    body = [c for c in REPORT_COLUMNS if c not in ("period", "os", "toggle", "params")]
    return out.select(*keys, *labels, *body)


def experiment_report(wide: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The 17-column report of one request."""
    return _finish(wide, [], spec_labels(spec))


def keyed_report(wide: DataFrame, labels: DataFrame, keys: Sequence[str], os_from_key: str | None = None) -> DataFrame:
    """Reports of many analyses; ``labels`` holds request columns per key (one row each, small).

    Labels are NULL for a key without a labels row.
    """
    joined = wide.join(labels, on=list(keys), how="left")
    lab = label_columns()
    if os_from_key is not None:
        lab[1] = F.col(os_from_key).alias("os")
    return _finish(joined, keys, lab)
