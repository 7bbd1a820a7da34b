"""Locating the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from splitlens.sources.activity import read_daily_activity, read_experiments


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_activity(spark, table_path(data_dir, "daily_activity"))


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_experiments(spark, table_path(data_dir, "experiments"))
