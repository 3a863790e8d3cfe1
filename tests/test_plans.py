"""Physical plans: no Python evaluation, broadcast lookups, pushdown, pruning, one scan per table."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from taxilens.jobs import batch
from taxilens.plans.quality import VARIED, dedupe_zone_trips
from taxilens.plans.refunds import match_refunds
from taxilens.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = [
    name
    for name in dir(batch)
    if not name.startswith("_") and callable(getattr(batch, name)) and name not in {"read_table"}
    and getattr(getattr(batch, name), "__module__", "") == batch.__name__
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, tiny_dir, name):
    plan = _plan(getattr(batch, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_pickup_borough",
        "top_zone_pairs",
        "trips_with_both_zones",
        "borough_flow_matrix",
        "intra_borough_trips_sql",
    ],
)
def test_zone_lookups_are_broadcast(spark, tiny_dir, name):
    plan = _plan(getattr(batch, name)(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_year_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(batch.night_trips_per_vendor_by_month(spark, tiny_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(tpep_pickup_datetime" in line for line in pushed)
    assert any("LessThan(tpep_pickup_datetime" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(batch.revenue_by_pickup_borough(spark, tiny_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("store_and_fwd_flag" not in s and "passenger_count" not in s for s in schemas)


def test_longest_trip_needs_no_window_over_vendors(spark, tiny_dir):
    plan = _plan(batch.longest_trip_per_vendor_typed(spark, tiny_dir))
    assert "Window" not in plan
    assert "partial_max" in plan


def _executed_plan(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_refunds_are_matched_in_one_shuffle_of_the_trips(spark, tiny_dir):
    plan = match_refunds(read_table(spark, tiny_dir, "zone_trips"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "__amount" not in plan[plan.index("Exchange"):]


def test_repeated_trips_are_shuffled_with_their_varied_columns_together(spark, tiny_dir):
    plan = dedupe_zone_trips(read_table(spark, tiny_dir, "zone_trips"))._jdf.queryExecution().executedPlan().toString()
    shuffled = re.search(r"Exchange hashpartitioning\((.*)\)", plan)[1]
    assert re.findall(r"([A-Za-z_]+)#", shuffled)[: len(VARIED)] == list(VARIED)


def test_peaks_shuffle_seconds_without_their_day(spark, tiny_dir):
    plan = batch.peak_trips_under_way_by_date(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(second#\d+L?, \d+\)", plan)
    assert re.search(r"Exchange hashpartitioning\(FLOOR\(\(cast\(second#", plan)
    assert not re.search(r"Exchange hashpartitioning\(day#", plan)
