"""Jobs that save reports: export, and delete, append or replace in the results store.

Each job works on a store under ``store_root`` (by default a fresh folder under the session's
shared checkpoint folder) whose first version is the ``results_store`` table of ``data_dir``,
writes the new version and returns it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.operators.report import keyed_report
from splitlens.plans import tables
from splitlens.plans.batch import REQUEST_LABELS, all_requests_analysis
from splitlens.plans.experiment import RequestJob
from splitlens.sources.export import REPORT_SCHEMA, read_report_csv, write_report_csv
from splitlens.sources.store import KEY, ResultsStore, replace_rows, to_store_rows, without_keys
from splitlens.sources.scratch import scratch_path, write_once
from splitlens.spec import valid_requests, validate_requests


def _store(spark, data_dir, store_root) -> ResultsStore:
    root = store_root or scratch_path(spark, "results-store")
    return ResultsStore(spark, root).start_from(tables.table_path(data_dir, "results_store"))


def _key_of(job: RequestJob) -> DataFrame:
    s = job.spec
    return job.spark.createDataFrame([(s.exp_name, s.test_params, s.exp_os)],
                                     T.StructType([T.StructField(c, T.StringType()) for c in KEY]))


def export_report_csv(spark: SparkSession, data_dir: str, exp_id: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write the request's report as headed CSV under ``out_dir`` and return what was written."""
    job = RequestJob(spark, data_dir, exp_id)
    folder = out_dir or scratch_path(spark, "exports")
    return read_report_csv(spark, write_report_csv(job.report(), job.spec, folder))


def delete_results(spark: SparkSession, data_dir: str, exp_id: int | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Remove every stored row of the request's (name, params, platform), whatever the period."""
    job = RequestJob(spark, data_dir, exp_id)
    store = _store(spark, data_dir, store_root)
    store.update(lambda rows: without_keys(rows, _key_of(job)))
    return store.read()


def append_results(spark: SparkSession, data_dir: str, exp_id: int | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Add the request's report rows to the store without removing anything."""
    job = RequestJob(spark, data_dir, exp_id)
    store = _store(spark, data_dir, store_root)
    report = to_store_rows(job.report())
    store.update(lambda rows: rows.unionByName(report))
    return store.read()


def replace_results_store(spark: SparkSession, data_dir: str, exp_id: int | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Replace the request's key in the store with its fresh report; an empty report changes nothing."""
    job = RequestJob(spark, data_dir, exp_id)
    store = _store(spark, data_dir, store_root)
    report = write_once(to_store_rows(job.report()), "report")
    store.update(lambda rows: replace_rows(rows, report))
    return store.read()


def dedupe_results_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Keep each distinct stored row once (all 17 columns equal, NULL equal to NULL)."""
    store = _store(spark, data_dir, store_root)
    store.update(lambda rows: rows.distinct())
    return store.read()


def report_vs_store(spark: SparkSession, data_dir: str, exp_id: int | None = None) -> DataFrame:
    """The fresh report beside the stored rows of the same key, to show what a save changes."""
    job = RequestJob(spark, data_dir, exp_id)
    s = job.spec
    stored = (spark.read.parquet(tables.table_path(data_dir, "results_store"))
              .filter((F.col("toggle") == s.exp_name) & (F.col("params") == s.test_params)
                      & (F.col("os") == s.exp_os)).distinct()
              .select(F.col("period").alias("stored_period"), "groups", "metric_name",
                      F.col("test").alias("stored_test"), F.col("p_value_ttest").alias("stored_p_value_ttest")))
    fresh = job.report().select("groups", "metric_name", F.col("test").alias("new_test"),
                                F.col("p_value_ttest_corrected").alias("new_p_value_ttest_corrected"))
    return stored.join(fresh, on=["groups", "metric_name"], how="full_outer").select(
        "stored_period", "groups", "metric_name", "stored_test", "new_test", "stored_p_value_ttest",
        "new_p_value_ttest_corrected")


# ---- all requests --------------------------------------------------------------------------
def _all_reports(spark, data_dir, exp_ids=None) -> DataFrame:
    analysis, exps = all_requests_analysis(spark, data_dir, exp_ids)
    labels = valid_requests(exps).select(*REQUEST_LABELS)
    return keyed_report(analysis.wide_results, labels, ["exp_id"])


def final_store(store: DataFrame, reports: DataFrame) -> DataFrame:
    """The store after replacing, in ascending ``exp_id`` order, every request's report.

    Applying replacements one after another leaves, for each key, the rows of the last request
    with a non-empty report, and the old rows of keys no such request has. That closed form is
    computed in one pass instead of one store rewrite per request.
    """
    last = reports.groupBy(*KEY).agg(F.max("exp_id").alias("exp_id"))
    winners = reports.join(last, on=[*KEY, "exp_id"], how="left_semi")
    return without_keys(store, last).unionByName(to_store_rows(winners))


def save_all_reports(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Report every valid request and replace each into the store, in one run.

    Invalid requests are skipped and listed next to the store (``_skipped``).
    """
    store = _store(spark, data_dir, store_root)
    verdicts = validate_requests(tables.experiments(spark, data_dir))
    verdicts.filter(~F.col("valid")).write.mode("overwrite").parquet(store.root + "/_skipped")
    reports = write_once(_all_reports(spark, data_dir), "reports")
    store.update(lambda rows: final_store(rows, reports))
    return store.read()


def _read_or_empty(spark, path, schema) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


KEYED_REPORT_SCHEMA = T.StructType([T.StructField("exp_id", T.LongType()), *REPORT_SCHEMA.fields])
_DONE = T.StructType([T.StructField("exp_id", T.LongType())])
_RUN = T.StructType([T.StructField("run", T.LongType()), T.StructField("finished", T.BooleanType())])


def save_all_reports_step(spark: SparkSession, data_dir: str, store_root: str,
                          requests_per_run: int | None = None) -> bool:
    """One start of the resumable batch save; returns True once the store holds its result.

    Progress is durable: each batch has a number and a folder with the staged reports of finished
    requests (per-request partitions, overwritten on a retry) and the list of those requests. A
    start stages up to ``requests_per_run`` pending requests in one scan; when none are left, it
    replaces the staged reports in the store as it then is, so saves made meanwhile stay. The next
    start begins a new batch.
    """
    store = ResultsStore(spark, store_root).start_from(tables.table_path(data_dir, "results_store"))
    runs_path = f"{store_root}/_runs"
    runs = _read_or_empty(spark, runs_path, _RUN).groupBy("run").agg(F.max("finished").alias("finished"))
    latest = runs.orderBy(F.desc("run")).first()
    run = 0 if latest is None else latest["run"] + latest["finished"]

    def record(finished: bool) -> None:
        spark.createDataFrame([(run, finished)], _RUN).coalesce(1).write.mode("append").parquet(runs_path)

    if latest is None or latest["finished"]:
        record(False)
    staged_path, done_path = (f"{store_root}/_batches/{run}/{x}" for x in ("staged", "done"))

    def pending() -> DataFrame:
        valid = valid_requests(tables.experiments(spark, data_dir)).select("exp_id")
        return valid.join(_read_or_empty(spark, done_path, _DONE), on="exp_id", how="left_anti")

    chunk = pending() if requests_per_run is None else pending().orderBy("exp_id").limit(requests_per_run)
    chunk = write_once(chunk, "requests")
    if not chunk.isEmpty():
        reports = _all_reports(spark, data_dir, chunk)
        (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("exp_id").parquet(staged_path))
        chunk.write.mode("append").parquet(done_path)
        if not pending().isEmpty():
            return False
    staged = _read_or_empty(spark, staged_path, KEYED_REPORT_SCHEMA)
    store.update(lambda rows: final_store(rows, staged))
    record(True)
    return True


def resume_all_reports(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       requests_per_run: int = 1000) -> DataFrame:
    """Run the resumable batch save, restarting it until it finishes, and return the store.

    Every start is a restart from the recorded progress, as after a stop at any point; the final
    store equals what ``save_all_reports`` produces.
    """
    root = store_root or scratch_path(spark, "results-store")
    while not save_all_reports_step(spark, data_dir, root, requests_per_run):
        pass
    return ResultsStore(spark, root).read()
