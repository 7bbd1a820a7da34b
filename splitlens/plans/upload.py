"""Jobs over uploaded unit tables (one table may hold the units of many requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.functions.metrics import discover_metric_set
from splitlens.operators.inference import LONG_COLUMNS, Analysis
from splitlens.operators.report import keyed_report
from splitlens.plans import tables
from splitlens.sources.upload import read_unit_upload as _read


def read_unit_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded unit rows: ids and arms as text ('' for NULL), NaN made NULL."""
    return _read(spark, tables.table_path(data_dir, "unit_upload"))


def discover_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics the upload defines by its column names (ratio pairs and mean-only columns)."""
    df = spark.read.parquet(tables.table_path(data_dir, "unit_upload"))
    ms = discover_metric_set(df.columns)
    rows = [(r.name, r.num, r.den, r.mean) for r in ms.ratios] + [(m.name, None, None, m.column) for m in ms.means]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("metric_name", "num_column", "den_column", "mean_column")])
    return spark.createDataFrame(rows, schema)


def upload_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    units = read_unit_upload(spark, data_dir)
    return Analysis(units, discover_metric_set(units.columns), keys=["exp_id"])


def uploaded_units_long_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long results of every uploaded request, including mean-only columns."""
    return upload_analysis(spark, data_dir).long_results.select("exp_id", *LONG_COLUMNS)


def uploaded_units_wide_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide results with Holm corrections for every uploaded request."""
    return upload_analysis(spark, data_dir).wide_results


def uploaded_units_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column report of every uploaded request, labelled from its request row."""
    labels = tables.experiments(spark, data_dir).select(
        "exp_id", "exp_os", "exp_toggle", "exp_name", "start_date", "end_date", "test_params")
    return keyed_report(upload_analysis(spark, data_dir).wide_results, labels, ["exp_id"])
