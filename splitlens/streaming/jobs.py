"""Streaming analysis of arriving activity files.

Activity arrives as Parquet files in a folder, in load order. Each micro-batch adds what its rows say of
each user to a history beside the results; a restart resumes from the offsets in the query's checkpoint folder
and repeats nothing. Only users with new rows are taken from the history: each gives what leaves the published
sums and what enters them. No watermark is set: a row counts towards its own day however late it lands.

Sums and results are published as versions, one folder per micro-batch, of which readers take the last
complete one. A version is the one before plus the batch's changes, so a batch that is replayed after a
failure writes the same again. Versions hold one row per arm, bucket and metric, whatever the number of users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from splitlens.functions.hashing import bucket_of
from splitlens.functions.metrics import default_metric_set
from splitlens.functions.stats import whole
from splitlens.operators import cohort as C
from splitlens.operators.changes import SUMS, as_bucket_sums, changes_of_partials, running_totals, summed_changes
from splitlens.operators.inference import Analysis
from splitlens.operators.report import experiment_report, keyed_report
from splitlens.operators.units import partial_units
from splitlens.sources.activity import ACTIVITY_SCHEMA
from splitlens.sources.scratch import write_once
from splitlens.sources.store import KEY, STORE_SCHEMA, ResultsStore, without_keys
from splitlens.spec import ExperimentSpec, valid_requests


def activity_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Activity as it arrives; without ``files_per_batch`` a batch takes all that has arrived."""
    stream = spark.readStream.schema(ACTIVITY_SCHEMA)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source_dir)


def _start(df: DataFrame, handler, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest_version(spark: SparkSession, folder: str, below: float = float("inf")) -> str | None:
    """Path of the last complete version under ``folder``, of a batch below ``below``; None if there is none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "batch=*/_SUCCESS")) or []
    versions = [int(x.getPath().getParent().getName().removeprefix("batch=")) for x in found]
    last = max((v for v in versions if v < below), default=None)
    return None if last is None else f"{folder}/batch={last}"


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result that a job last published in ``output_dir``."""
    return spark.read.parquet(latest_version(spark, f"{output_dir}/published"))


def _publish(result: DataFrame, output_dir: str, batch_id: int) -> None:
    result.write.mode("overwrite").parquet(f"{output_dir}/published/batch={batch_id}")


def _add_changes(sums: DataFrame, keys: list[str], output_dir: str, batch_id: int) -> DataFrame:
    """The sums of all batches up to this one, as a new version: those of the batch before plus ``sums``."""
    spark, folder = sums.sparkSession, f"{output_dir}/sums"
    before = latest_version(spark, folder, batch_id)
    if before:
        added = [c for c in sums.columns if c not in keys]
        sums = spark.read.schema(sums.schema).parquet(before).unionByName(sums).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in added])
    sums.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return spark.read.schema(sums.schema).parquet(f"{folder}/batch={batch_id}")


def _with_history(spark: SparkSession, rows: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """What all batches up to this one said of users, with their ``batch``; ``rows`` are this one's part."""
    rows.write.mode("overwrite").parquet(f"{output_dir}/users/batch={batch_id}")
    return spark.read.schema(rows.schema.add("batch", "long")).parquet(f"{output_dir}/users").filter(F.col("batch") <= batch_id)


def _user_changes(spark: SparkSession, rows: DataFrame, step: Column, output_dir: str, batch_id: int, keys: Sequence[str] = ()) -> DataFrame:
    """What the batch's rows change of each user, by ``step``; see ``changes_of_partials``."""
    known = _with_history(spark, partial_units(rows.withColumn("step", step), [*keys, "step"]), output_dir, batch_id)
    new, user = F.col("batch") == batch_id, [*keys, "user_pseudo_id"]
    if latest_version(spark, f"{output_dir}/users", batch_id):
        known = known.join(known.filter(new).select(*user).distinct(), on=user, how="left_semi")
    else:
        # Without earlier batches every user has new rows.
        known = known.dropna(subset=user)
    # All that was known before is one step, which comes first.
    steps = known.withColumn("step", F.when(new, F.col("step")))
    return changes_of_partials(steps, "step", keys=keys).filter("step IS NOT NULL")


def run_arm_totals(spark: SparkSession, source_dir: str, spec: ExperimentSpec, checkpoint_dir: str,
                   output_dir: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain one request's per-arm metric totals as they were after each day of arrivals.

    Only users with new rows are touched: each gives the contribution that leaves its arm and the one that
    enters, and these changes are kept per batch in ``output_dir``. After every batch the totals of all load days are published as a new version; see
    ``read_arm_totals``. A batch that runs again writes the same changes and version again.

    Batches must arrive in order of loading; a load day may be spread over several.
    """
    stream = activity_stream(spark, source_dir, files_per_batch)
    cohort = C.cohort_rows(stream, spec).withColumn("arm", C.arm_of(F.col("ab_tests"), F.lit(spec.exp_toggle)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = spark
        changed = _user_changes(s, batch, F.to_date("loaded_at"), output_dir, batch_id).withColumnRenamed("step", "load_day")
        sums = summed_changes(changed, ["load_day", "group_field"])
        sums.write.mode("overwrite").parquet(f"{output_dir}/changes/batch={batch_id}")
        known = s.read.schema(sums.schema.add("batch", "long")).parquet(f"{output_dir}/changes").filter(F.col("batch") <= batch_id)
        known = known.groupBy("load_day", "group_field", "metric_name", "ord").agg(*[F.sum(c).alias(c) for c in SUMS])
        # At most as many days as the calendar has.
        arrived = s.read.parquet(f"{output_dir}/users").filter(F.col("batch") <= batch_id).select("step").distinct()
        days = F.array(*[F.lit(r[0]) for r in arrived.orderBy("step").collect()]).cast("array<date>")
        totals = running_totals(known, "load_day", ["group_field"], days)
        totals.select("load_day", "group_field", "metric_name", whole(F.col("sn"), F.col("snr")).alias("num_total"),
                      whole(F.col("sd"), F.col("sdr")).alias("den_total")).write.mode("overwrite").parquet(f"{output_dir}/totals/batch={batch_id}")

    return _start(cohort, publish, checkpoint_dir, available_now)


def read_arm_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """``load_day, group_field, metric_name, num_total, den_total`` of the last version published."""
    versions = spark.read.parquet(f"{output_dir}/totals")
    return versions.filter(F.col("batch") == versions.agg(F.max("batch")).first()[0]).drop("batch")


BUCKET = ["group_field", "bakets", "metric_name", "ord"]


def run_experiment_report(spark: SparkSession, source_dir: str, spec: ExperimentSpec, checkpoint_dir: str,
                          output_dir: str, files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Publish one request's report anew after every arrival batch; see ``read_published``."""
    rows = C.cohort_rows(activity_stream(spark, source_dir, files_per_batch), spec).withColumn(
        "arm", C.arm_of(F.col("ab_tests"), F.lit(spec.exp_toggle)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = _user_changes(spark, batch, F.lit(0), output_dir, batch_id).withColumn("bakets", bucket_of(F.col("user_pseudo_id"), F.lit(spec.exp_toggle)))
        totals = _add_changes(summed_changes(changed, BUCKET[:2]), BUCKET, output_dir, batch_id).filter("n > 0")
        analysis = Analysis(None, default_metric_set(), bucket_sums=as_bucket_sums(totals))
        _publish(experiment_report(analysis.wide_results, spec), output_dir, batch_id)

    return _start(rows, publish, checkpoint_dir, available_now)


def run_daily_exposure(spark: SparkSession, source_dir: str, experiments: DataFrame, checkpoint_dir: str,
                       output_dir: str, files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Publish daily exposed users and rows per arm of all valid requests; see ``read_published``."""
    rows = C.request_cohorts(activity_stream(spark, source_dir, files_per_batch), experiments).select(
        "exp_id", C.user_key().alias("user"), F.to_date("event_date").alias("day"), F.coalesce("arm", F.lit("")).alias("arm"))
    keys = ["exp_id", "day", "arm"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        users, seen = f"{output_dir}/users", batch.select(*keys, "user", F.lit(1).cast("long").alias("rows"), F.lit(True).alias("new"))
        if latest_version(spark, users, batch_id):
            # A user counts on a day and in an arm with the first batch that has such rows.
            before = batch.sparkSession.read.schema(seen.schema.add("batch", "long")).parquet(users).filter(F.col("batch") < batch_id).filter("new IS NOT FALSE")
            seen = seen.unionByName(before.select(*keys, "user", F.lit(0).cast("long").alias("rows"), F.lit(False).alias("new")))
        seen = seen.groupBy(*keys, "user").agg(F.sum("rows").alias("rows"), F.min("new").alias("new")).filter("rows > 0")
        seen.write.mode("overwrite").parquet(f"{users}/batch={batch_id}")
        # Sums start at the files, so users are dealt to tasks only once.
        sums = spark.read.schema(seen.schema).parquet(f"{users}/batch={batch_id}").groupBy(*keys).agg(
            F.count_if("new").alias("users"), F.sum("rows").alias("rows"))
        _publish(_add_changes(sums, keys, output_dir, batch_id), output_dir, batch_id)

    return _start(rows, publish, checkpoint_dir, available_now)


def run_store_refresh(spark: SparkSession, source_dir: str, experiments: DataFrame, store: ResultsStore, checkpoint_dir: str,
                      output_dir: str, files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the results store current for all valid requests.

    After each batch, the keys (name, params, platform) of requests whose cohorts received rows are
    replaced: each gets the rows of its request with the greatest id among those with a non-empty report, as
    replacing every request in id order would leave. If none has one any more, because users moved to other
    arms, the key gets back the rows that it had before the job replaced them.
    """
    from splitlens.plans.store import final_store

    rows = C.request_cohorts(activity_stream(spark, source_dir, files_per_batch), experiments)
    labels = valid_requests(experiments).select(
        "exp_id", "exp_os", "exp_toggle", "exp_name", "start_date", "end_date", "test_params")
    keys = labels.select("exp_id", F.col("exp_name").alias("toggle"), F.col("test_params").alias("params"), F.col("exp_os").alias("os"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = spark
        changed = _user_changes(s, batch, F.lit(0), output_dir, batch_id, ["exp_id", "exp_toggle"]).withColumn(
            "bakets", bucket_of(F.col("user_pseudo_id"), F.col("exp_toggle")))
        sums = summed_changes(changed, ["exp_id", *BUCKET[:2]])
        totals = _add_changes(sums, ["exp_id", *BUCKET], output_dir, batch_id).filter("n > 0")
        arrived = s.read.parquet(f"{output_dir}/users/batch={batch_id}")
        touched = write_once(keys.join(arrived.select("exp_id").distinct(), on="exp_id", how="left_semi").select(*KEY).distinct(), "touched")
        affected = keys.join(touched, on=KEY, how="left_semi").select("exp_id")
        analysis = Analysis(None, default_metric_set(), keys=["exp_id"],
                            bucket_sums=as_bucket_sums(totals.join(affected, on="exp_id", how="left_semi")))
        reports = write_once(keyed_report(analysis.wide_results, labels, ["exp_id"]), "reports")

        # Keys replaced so far, and the rows that they had before. A batch that runs again finds its own
        # record and keeps it, as the store may hold its reports already.
        known, replaced = f"{output_dir}/known", f"{output_dir}/replaced"

        def version(folder: str, schema: T.StructType, below: int = batch_id + 1) -> DataFrame:
            found = latest_version(s, folder, below)
            return s.read.schema(schema).parquet(found) if found else s.createDataFrame([], schema)

        if latest_version(s, known, batch_id + 1) != f"{known}/batch={batch_id}":
            keys_before = version(known, touched.schema)
            new = reports.select(*KEY).distinct().join(keys_before, on=KEY, how="left_anti")
            version(replaced, STORE_SCHEMA, batch_id).unionByName(store.read().join(new, on=KEY, how="left_semi")).write.mode("overwrite").parquet(f"{replaced}/batch={batch_id}")
            keys_before.unionByName(new).write.mode("overwrite").parquet(f"{known}/batch={batch_id}")
        emptied = touched.join(version(known, touched.schema), on=KEY, how="left_semi").join(reports, on=KEY, how="left_anti")
        restored = version(replaced, STORE_SCHEMA).join(emptied, on=KEY, how="left_semi")
        store.update(lambda rows: final_store(
            without_keys(rows, emptied).unionByName(restored), reports))

    return _start(rows, publish, checkpoint_dir, available_now)
