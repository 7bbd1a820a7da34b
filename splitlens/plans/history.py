"""The results store over time: which save added each row, and which one replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitlens.plans import tables
from splitlens.sources.store import KEY, STORE_COLUMNS, STORE_SCHEMA


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that the store ever held, with the save that added it and the one that removed it.

    A save replaces all rows of its name, parameter label and platform; saves without results change
    nothing. So a row stays until the next save of its key that has results. Saves are put in order
    without their results, and a key's rows never meet in one task.
    """
    saves = spark.read.parquet(tables.table_path(data_dir, "report_saves"))
    saves = saves.withColumn("results", F.filter("results", lambda x: x.isNotNull())).filter(F.size("results") > 0)
    ordered = Window.partitionBy(*KEY).orderBy("saved_at", "save_id")
    following = F.lead(F.struct("save_id", "saved_at")).over(ordered)
    times = saves.select("save_id", "saved_at", *KEY)
    replaced = times.select("save_id", following["save_id"].alias("replaced_by"), following["saved_at"].alias("replaced_at"))

    own = [F.col(f"r.{c}").alias(c) if c not in ("period", *KEY) else F.col(c) for c in STORE_COLUMNS]
    head = ["save_id", "saved_at", "exp_id", "replaced_by", "replaced_at"]
    added = saves.join(replaced, on="save_id").withColumn("r", F.explode("results")).select(*head, *own)

    first = times.groupBy(*KEY).agg(F.min(F.struct("saved_at", "save_id")).alias("first"))
    started = spark.read.schema(STORE_SCHEMA).parquet(tables.table_path(data_dir, "results_store")).join(first, on=KEY, how="left")
    none = {c: F.lit(None).cast(saves.schema[c].dataType).alias(c) for c in head[:3]}
    return added.unionByName(started.select(
        *none.values(), F.col("first.save_id").alias("replaced_by"), F.col("first.saved_at").alias("replaced_at"), *STORE_COLUMNS))
