"""Daily activity and analysis requests, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from splitlens.functions.metrics import CONVERSION_COUNTERS

ASSIGNMENT = T.StructType([T.StructField("toggle", T.StringType()), T.StructField("arm", T.StringType())])

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_date", T.TimestampNTZType()),
        T.StructField("platform_detailed", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("ab_tests", T.ArrayType(ASSIGNMENT)),
        T.StructField("any_active", T.IntegerType()),
    ]
    + [T.StructField(c, T.LongType()) for c in CONVERSION_COUNTERS]
    + [
        T.StructField("revenue", T.DoubleType()),
        T.StructField("margin", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("exp_id", T.LongType()),
        T.StructField("exp_os", T.StringType()),
        T.StructField("exp_toggle", T.StringType()),
        T.StructField("exp_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("test_params", T.StringType()),
    ]
)


def _shape(dt: T.DataType) -> str:
    """Type text without nullability, so that only names and types are compared."""
    return dt.simpleString()


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check that ``df`` has every declared column with its declared type; keep only those.

    Fails before any row is read when a column is missing or has another type.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _shape(have[field.name]) != _shape(field.dataType):
            problems.append(
                f"column {field.name} is {_shape(have[field.name])}, expected {_shape(field.dataType)}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    """The activity table at ``path`` with the declared columns, rows and values unchanged."""
    return conform(spark.read.parquet(path), ACTIVITY_SCHEMA, "daily activity")


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), EXPERIMENTS_SCHEMA, "experiments")
