"""Totals of very small and large values, saves that meet, and texts that CSV files must keep."""

import pytest

from splitlens.functions.metrics import discover_metric_set
from splitlens.operators.inference import Analysis
from splitlens.plans import batch, experiment
from splitlens.plans.batch_sql import READ_UNIT_UPLOAD_SQL
from splitlens.sources.scratch import scratch_path
from splitlens.sources.store import STORE_SCHEMA, ResultsStore


def test_totals_keep_small_and_large_values(spark):
    rows = [("0", 1, 2e-10, 1.0), ("0", 2, 4e-10, 1.0), ("1", 1, 1e30, 1.0), ("1", 2, 2e30, 2.5), ("2", 1, None, None)]
    units = spark.createDataFrame(rows, "group_field string, bakets int, x_num double, x_den double")
    stats = Analysis(units, discover_metric_set(units.columns)).arm_stats
    found = {r.group_field: (r.num_total, r.den_total) for r in stats.collect()}
    assert found["0"] == (pytest.approx(6e-10), 2.0) and found["1"] == (pytest.approx(3e30), 3.5) and found["2"] == (0, 0)


def test_saves_that_meet_both_survive(spark):
    store = ResultsStore(spark, scratch_path(spark, "store"))
    row = {f.name: None for f in STORE_SCHEMA.fields}
    first, second = (spark.createDataFrame([row | {"toggle": x}], STORE_SCHEMA) for x in ("first", "second"))
    met = []

    def change(rows):
        if not met:
            met.append(ResultsStore(spark, store.root).update(lambda own: own.unionByName(second)))
        return rows.unionByName(first)

    assert store.update(change) == 1 and met == [0]
    assert {r.toggle for r in store.read().collect()} == {"first", "second"} and store.read(0).count() == 1


def test_unit_tables_scan_the_activity_once(spark, sf0001):
    for job in (experiment.prepare_units_job, experiment.custom_query_units, batch.hot_user_share):
        found = job(spark, sf0001)
        assert found.count() > 0 and not any("daily_activity" in x for x in found.inputFiles())
