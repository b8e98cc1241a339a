"""Physical plans: top-k without a global sort, group limits before the
shuffle, pushed filters and no Python in the trending path."""

import datetime as dt

from encore.plans import listens, log, stored_events
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trending_stays_in_the_jvm_and_takes_top_k(spark):
    plan = _plan(stored_events.trending_now(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_sum" in plan


def test_top_artists_aggregates_partially(spark):
    plan = _plan(listens.top_artists(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_replay_pushes_the_bound_into_the_scan(spark):
    df = log.replay_log(spark, data_dir("sf0.001"), since=dt.datetime(2026, 10, 30))
    assert "GreaterThanOrEqual(arrival_time" in _plan(df)


def test_shard_heads_limit_before_the_shuffle(spark):
    plan = _plan(log.shard_heads(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(listens.top_artists(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<Artist:string>" in plan


def test_table_trending_prunes_dates_and_pushes_the_bound(spark):
    from encore.plans import archive
    df = archive.trending_from_event_table(spark, data_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "LessThanOrEqual(effective_time" in plan
