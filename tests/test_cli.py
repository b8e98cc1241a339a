"""The command-line runner."""

import pytest

from encore.__main__ import JOBS, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out.split()
    assert "trending_now" in out and len(out) == len(JOBS)


def test_saves_an_answer(spark, scratch):
    main(["top_artists", data_dir("sf0.001"), "--save", scratch])
    rows = spark.read.parquet(scratch).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))


def test_options_reach_the_job(spark, scratch):
    tables = data_dir("sf0.001")
    main(["sql_over_sinks", tables, "--query", "SELECT count(*) AS n FROM music_events", "--save", f"{scratch}/sql"])
    stored = spark.read.parquet(f"{tables}/event_items.parquet").count()
    assert spark.read.parquet(f"{scratch}/sql").first().n == stored
    main(["trending_now", tables, "--window", "365 days", "--top", "7", "--save", f"{scratch}/trend"])
    rows = spark.read.parquet(f"{scratch}/trend").collect()
    assert len(rows) == 7 and rows[0].window == "365_days"
    main(["trending_now", tables, "--as-of", "2001-01-01T00:00:00Z", "--save", f"{scratch}/past"])
    assert spark.read.parquet(f"{scratch}/past").count() == 0


def test_an_option_that_a_job_does_not_take_is_an_error(capsys):
    with pytest.raises(SystemExit):
        main(["top_artists", "unused", "--window", "1 hour"])
    assert "takes no --window" in capsys.readouterr().err
