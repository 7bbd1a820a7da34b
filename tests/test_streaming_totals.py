"""Results kept over a stream against the same results computed from all rows that had arrived."""

import tempfile

import pytest
from pyspark.sql import functions as F

from splitlens.functions.metrics import CONVERSION_COUNTERS, DEFAULT_METRICS
from splitlens.plans import batch, store, tables
from splitlens.plans.experiment import RequestJob
from splitlens.sources.store import ResultsStore
from splitlens.spec import resolve_request
from splitlens.streaming.jobs import (_user_changes, read_arm_totals, read_published, run_arm_totals, run_daily_exposure,
                                      run_experiment_report, run_store_refresh)
from tests.frames import _close, _key, rows_of_spark


def test_totals_after_each_load_day(spark, odd):
    """Activity arrives in three parts, one of them ending within a day, and the job starts anew for each."""
    base, activity = tempfile.mkdtemp(prefix="stream-"), tables.activity(spark, odd)
    spec = resolve_request(tables.experiments(spark, odd))
    job = RequestJob(spark, odd, spec=spec)
    days = [r[0] for r in job.cohort().select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    noon = F.lit(f"{days[len(days) // 2]} 12:00:00").cast("timestamp_ntz")
    late = F.lit(f"{days[-2]} 00:00:00").cast("timestamp_ntz")
    loaded = F.col("loaded_at")
    for part in (loaded <= noon, (loaded > noon) & (loaded < late), loaded >= late):
        activity.where(part).write.mode("append").parquet(f"{base}/arrivals")
        run_arm_totals(spark, f"{base}/arrivals", spec, f"{base}/checkpoint", f"{base}/out").awaitTermination()

    found = {(r.load_day, r.group_field, r.metric_name): (r.num_total, r.den_total) for r in read_arm_totals(spark, f"{base}/out").collect()}
    assert sorted({day for day, *_ in found}) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        so_far = RequestJob(spark, odd, spec=spec, activity=activity.where(F.to_date(loaded) <= F.lit(day)))
        totals = {(day, r.group_field, r.metric_name): (r.num_total, r.den_total) for r in so_far.analysis().arm_stats.collect()}
        assert {k: v for k, v in found.items() if k[0] == day} == totals


@pytest.fixture(scope="module")
def arrivals(spark, odd):
    """The activity in two parts by loading; ``after_each`` starts a job once each has arrived."""
    activity, loaded = tables.activity(spark, odd), F.col("loaded_at")
    middle = activity.selectExpr("percentile_approx(unix_seconds(cast(loaded_at as timestamp)), 0.5)").first()[0]
    early = F.unix_seconds(loaded.cast("timestamp")) <= middle

    def after_each(start) -> str:
        base = tempfile.mkdtemp(prefix="stream-")
        for part in (early, ~early):
            activity.where(part).coalesce(1).write.mode("append").parquet(f"{base}/arrivals")
            start(f"{base}/arrivals", f"{base}/checkpoint", f"{base}/out").awaitTermination()
        return f"{base}/out"

    return after_each


def assert_equal_rows(found, expected):
    (names, a), (others, b) = rows_of_spark(found.select(*expected.columns)), rows_of_spark(expected)
    assert names == others and len(a) == len(b)
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


def test_report_over_a_stream(spark, odd, arrivals):
    spec = resolve_request(tables.experiments(spark, odd))
    out = arrivals(lambda source, checkpoint, out: run_experiment_report(spark, source, spec, checkpoint, out))
    assert_equal_rows(read_published(spark, out), RequestJob(spark, odd, spec=spec).report())


def test_exposure_over_a_stream(spark, odd, arrivals):
    requests = tables.experiments(spark, odd)
    out = arrivals(lambda source, checkpoint, out: run_daily_exposure(spark, source, requests, checkpoint, out))
    assert_equal_rows(read_published(spark, out), batch.daily_exposure(spark, odd))
    # What is known of users is a table that grows by one row per user, day and arm of a batch.
    known = spark.read.parquet(f"{out}/users")
    assert known.count() == known.select("batch", "exp_id", "user", "day", "arm").distinct().count() > 0
    # It says itself who was new, so that each batch deals users to tasks once and then only adds up its rows.
    assert known.where("new").count() == known.select("exp_id", "user", "day", "arm").distinct().count()


def test_store_over_a_stream(spark, odd, arrivals):
    requests, root = tables.experiments(spark, odd), tempfile.mkdtemp(prefix="store-")
    results = ResultsStore(spark, root).start_from(tables.table_path(odd, "results_store"))
    arrivals(lambda source, checkpoint, out: run_store_refresh(spark, source, requests, results, checkpoint, out))
    assert_equal_rows(results.read(), store.save_all_reports(spark, odd))


def test_only_later_batches_look_for_known_users(spark):
    """Made-up users: the first batch takes all its rows, later ones those of users with new rows. NULL requests have no changes."""
    out = tempfile.mkdtemp(prefix="stream-")
    schema = "exp_id long, user_pseudo_id string, arm string, any_active int, revenue double"
    counters = {c: F.lit(1).cast("long") for c in CONVERSION_COUNTERS} | {"margin": F.lit(1.0)}
    found = []
    for batch_id, users in enumerate(([(1, "a"), (1, "b"), (None, "a"), (1, None)], [(1, "b"), (None, "b")])):
        rows = spark.createDataFrame([(i, user, "0", 1, 5.0) for i, user in users], schema).withColumns(counters)
        changed = _user_changes(spark, rows, F.lit(0), out, batch_id, ["exp_id"])
        joins = "Join" in changed._jdf.queryExecution().optimizedPlan().toString()
        arpu = DEFAULT_METRICS.index("arpu")
        found.append((joins, sorted((r.exp_id, r.user_pseudo_id, r.now[arpu].num, r.before and r.before[arpu].num) for r in changed.collect())))
    assert found == [(False, [(1, "", 5.0, None), (1, "a", 5.0, None), (1, "b", 5.0, None)]), (True, [(1, "b", 10.0, 5.0)])]


def test_store_gets_old_rows_back(spark, odd):
    """The only control user turns up in a treatment later, so the report becomes empty. All rows are made up."""
    base, activity = tempfile.mkdtemp(prefix="stream-"), tables.activity(spark, odd)
    requests = tables.experiments(spark, odd)
    spec = resolve_request(requests)
    requests = requests.where(F.col("exp_id") == spec.exp_id)
    key = {"toggle": spec.exp_name, "params": spec.test_params, "os": spec.exp_os}
    old = spark.read.parquet(tables.table_path(odd, "results_store")).limit(2).withColumns({c: F.lit(v) for c, v in key.items()})
    old.write.parquet(f"{base}/old")
    results = ResultsStore(spark, f"{base}/store").start_from(f"{base}/old")
    sizes = []
    row = RequestJob(spark, odd, spec=spec).cohort().drop("arm").limit(1)
    for users in ([("a", "0"), ("b", "1")], [("a", "1")]):
        people = spark.createDataFrame(users, "user string, given string")
        rows = row.crossJoin(people).withColumns({"user_pseudo_id": F.col("user"), "ab_tests": F.array(F.struct(
            F.lit(spec.exp_toggle).alias("toggle"), F.col("given").alias("arm")))})
        rows.select(*activity.columns).coalesce(1).write.mode("append").parquet(f"{base}/arrivals")
        run_store_refresh(spark, f"{base}/arrivals", requests, results, f"{base}/checkpoint", f"{base}/out").awaitTermination()
        sizes.append(results.read().count())
    assert sizes == [19, 2]
    assert_equal_rows(results.read(), spark.read.parquet(f"{base}/old"))
