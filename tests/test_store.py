"""Results store and export jobs: reference SQL, round trips and idempotence."""

import os
import tempfile

import pytest

from splitlens.plans import experiment as E
from splitlens.plans import store as ST
from splitlens.plans import store_sql as S
from splitlens.plans.experiment_sql import EXPERIMENT_REPORT_SQL
from splitlens.sources.store import ResultsStore
from tests.frames import assert_same, duck


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


CASES = [
    (ST.delete_results, S.DELETE_RESULTS_SQL),
    (ST.append_results, S.APPEND_RESULTS_SQL),
    (ST.replace_results_store, S.REPLACE_RESULTS_STORE_SQL),
    (ST.dedupe_results_store, S.DEDUPE_RESULTS_STORE_SQL),
    (ST.save_all_reports, S.SAVE_ALL_REPORTS_SQL),
    (ST.resume_all_reports, S.SAVE_ALL_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001, store_root=fresh("store-")), duck(sf001), sql)


def test_report_vs_store(spark, sf001):
    assert_same(ST.report_vs_store(spark, sf001), duck(sf001), S.REPORT_VS_STORE_SQL,
                ["stored_period", "groups", "metric_name"])


def test_replace_twice_equals_once(spark, sf001):
    root = fresh("store-")
    once = ST.replace_results_store(spark, sf001, store_root=root).collect()
    twice = ST.replace_results_store(spark, sf001, store_root=root).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))
    assert ResultsStore(spark, root).version() == 2


def test_resume_after_partial_runs_equals_uninterrupted(spark, sf001):
    root = fresh("store-")
    assert ST.save_all_reports_step(spark, sf001, root, requests_per_run=3) is False
    assert ST.save_all_reports_step(spark, sf001, root, requests_per_run=5) is False
    while not ST.save_all_reports_step(spark, sf001, root, requests_per_run=2):
        pass
    resumed = ResultsStore(spark, root).read().collect()
    straight = ST.save_all_reports(spark, sf001, store_root=fresh("store-")).collect()
    assert sorted(map(str, resumed)) == sorted(map(str, straight))
    assert ST.save_all_reports_step(spark, sf001, root) is True


def test_export_round_trip(spark, sf001):
    out = fresh("export-")
    written = ST.export_report_csv(spark, sf001, out_dir=out)
    assert_same(written, duck(sf001), EXPERIMENT_REPORT_SQL, ["groups", "metric_name"])
    first = sorted(map(str, written.collect()))
    again = ST.export_report_csv(spark, sf001, out_dir=out)
    assert sorted(map(str, again.collect())) == first
    names = os.listdir(out)
    assert len(names) == 1 and names[0].startswith("ios_") and "_param_" in names[0]


def test_a_stopped_save_does_not_block_the_next(spark, sf001):
    """A record without content, as a stop while writing it would leave, and one that was never named."""
    root = fresh("store-")
    ST.delete_results(spark, sf001, store_root=root)
    for name in ("000000000002.json", ".f00d"):
        open(os.path.join(root, "_commits", name), "w").close()
    before = ResultsStore(spark, root).read().count()
    ST.append_results(spark, sf001, store_root=root)
    store = ResultsStore(spark, root)
    assert store.version() == 3 and store.read().count() > before and store.read(1).count() == before


def test_a_version_is_recorded_once(spark):
    store = ResultsStore(spark, fresh("store-"))
    assert store._record(4, "a") and not store._record(4, "b") and store.path_of(4) == "a"
