"""Compaction of the event archive on made-up objects: a stop at any step
loses and doubles nothing."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from encore.schemas import EVENT_ITEMS
from encore.sinks import compaction as cp
from encore.sinks import events as sinks

AT = datetime(2026, 3, 1, 12, 0, 0, 123456, timezone.utc)
DAYS = {1: 12, 2: 7, 3: 5}


def objects(spark):
    """A few events a day. Two share an id, and some bodies are odd."""
    rows = [(f"events/2026/03/{d:02}/{k}.json", AT, json.dumps({"event_id": "same" if k < 2 else f"{d}-{k}", "artist": " É\"\n", "playcount": "12.7",
                                                                "latency_ms": None, "unknown": [k, {"a": 1}]}, indent=2)) for d, n in DAYS.items() for k in range(n)]
    rows += [("events/2026/13/45/x.json", AT, "{}"), ("elsewhere.json", AT, "not json\r\n\t"), ("events/2026/03/01/empty.json", AT, "")]
    return spark.createDataFrame(rows, cp.OBJECT)


def stored(spark, archive):
    return sorted(map(str, cp.archived_events(spark, archive).drop("compacted").collect()))


def files(spark, archive, day):
    rows = cp._compacted(spark, archive).where(F.col("archive_date") == day)
    return rows.select(F.input_file_name()).distinct().count(), rows.count()


@pytest.mark.parametrize("stop", ["write", "check", "switch", None])
def test_a_stop_at_any_step_keeps_every_object_once(spark, scratch, stop):
    cp.land_objects(objects(spark), scratch)
    before = stored(spark, scratch)
    assert len(before) == objects(spark).count()

    def stopping(step):
        if step == stop:
            raise RuntimeError("stopped")

    if stop:
        with pytest.raises(RuntimeError, match="stopped"):
            cp.compact_archive(spark, scratch, after_step=stopping)
        assert stored(spark, scratch) == before
    done = cp.compact_archive(spark, scratch)
    assert done == ([] if stop == "switch" else [date(2026, 3, 1), date(2026, 3, 2)])
    assert stored(spark, scratch) == before and cp.compact_archive(spark, scratch) == []
    flags = {(r.archive_date, r.compacted) for r in cp.archived_events(spark, scratch).collect()}
    assert flags == {(date(2026, 3, 1), True), (date(2026, 3, 2), True), (date(2026, 3, 3), False), (None, False)}


def test_days_close_one_after_another_and_fields_stay_exact(spark, scratch):
    cp.land_objects(objects(spark), scratch)
    assert cp.compact_archive(spark, scratch, date(2026, 3, 2)) == [date(2026, 3, 1)]
    assert cp.compact_archive(spark, scratch, date(2026, 4, 1)) == [date(2026, 3, 2), date(2026, 3, 3)]
    assert files(spark, scratch, date(2026, 3, 1)) == (1, DAYS[1] + 1)
    compacted = cp._compacted(spark, scratch).select("object_key", "last_modified", "body")
    wanted = objects(spark).where("object_key LIKE 'events/2026/03/%'")
    assert sorted(compacted.collect()) == sorted(wanted.collect())


def test_damaged_new_files_are_not_used(spark, scratch, monkeypatch):
    cp.land_objects(objects(spark), scratch)
    before, whole = stored(spark, scratch), cp._compacted
    monkeypatch.setattr(cp, "_compacted", lambda *a: whole(*a).where("object_key NOT LIKE '%/3.json'"))
    with pytest.raises(RuntimeError, match="unchanged"):
        cp.compact_archive(spark, scratch)
    monkeypatch.undo()
    assert stored(spark, scratch) == before


def test_tasks_for_small_files_do_not_grow_with_their_number(spark, scratch):
    many = spark.range(32 * (spark.sparkContext.defaultParallelism + 2)).select(
        F.format_string("events/2026/03/01/%d.json", "id").alias("object_key"), F.lit(AT).alias("last_modified"), F.lit("{}").alias("body"))
    cp.land_objects(many, scratch)
    landed = cp.archived_events(spark, scratch)
    assert spark.read.text(f"{scratch}/landed").select(F.input_file_name()).distinct().count() == many.count() == landed.count()
    assert landed.select(F.spark_partition_id()).distinct().count() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("reached_by_spark_alone", ["landing", "reading"])
def test_both_ways_to_reach_an_archive_agree(spark, scratch, monkeypatch, reached_by_spark_alone):
    with monkeypatch.context() as m:
        if reached_by_spark_alone == "landing":
            m.setattr(cp, "mounted_path", lambda *a: None)
        cp.land_objects(objects(spark), scratch)
    if reached_by_spark_alone == "reading":
        monkeypatch.setattr(cp, "mounted_path", lambda *a: None)
    landed = cp._landed(spark, scratch, [date(2026, 3, 2)]).drop("archive_date")
    assert sorted(landed.collect()) == sorted(objects(spark).where("object_key NOT LIKE 'events/2026/03/02/%'").collect())


def test_a_second_load_of_a_date_keeps_the_first(spark, scratch):
    items = spark.createDataFrame([(str(k), f"2026-03-0{1 + k % 2}T10:00:00", None, "a", "t", None, k, "5", None, 1.0, None, None, None) for k in range(20)], EVENT_ITEMS)
    for load in (items.where("listeners < 12"), items.where("listeners >= 8"), items):
        sinks.write_event_table(sinks.typed_items(load), f"{scratch}/table", replace="nothing")
        sinks.write_event_lake(sinks.archive_docs(load), f"{scratch}/lake", replace="nothing")
    ids = sorted(str(k) for k in range(20))
    assert sorted(r.event_id for r in sinks.read_event_table(spark, f"{scratch}/table").collect()) == ids
    assert sorted(r.event_id for r in sinks.read_event_lake_docs(spark, f"{scratch}/lake").collect()) == ids
