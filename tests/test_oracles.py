"""Each named job equals its SQL statement over the real tables, at two
scales and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from encore.plans import archive, charts, history, listens, log, serving, similarity, stored_events, streams, telemetry
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_rows

CASES = [
    (listens.read_listens, listens.READ_LISTENS_SQL),
    (listens.top_artists, listens.TOP_ARTISTS_SQL),
    (listens.top_tracks, listens.TOP_TRACKS_SQL),
    (listens.top_albums, listens.TOP_ALBUMS_SQL),
    (listens.batch_leaderboards, listens.BATCH_LEADERBOARDS_SQL),
    (listens.leaderboard_display, listens.LEADERBOARD_DISPLAY_SQL),
    (listens.shared_titles, listens.SHARED_TITLES_SQL),
    (listens.approx_top_artists, listens.APPROX_TOP_ARTISTS_SQL),
    (charts.chart_entries, charts.CHART_ENTRIES_SQL),
    (charts.chart_events, charts.CHART_EVENTS_SQL),
    (log.unnest_deliveries, log.UNNEST_DELIVERIES_SQL),
    (log.replay_log, log.REPLAY_LOG_SQL),
    (log.decode_records, log.DECODE_RECORDS_SQL),
    (log.rejected_records, log.REJECTED_RECORDS_SQL),
    (log.ingest_report, log.INGEST_REPORT_SQL),
    (log.shard_heads, log.SHARD_HEADS_SQL),
    (log.latest_events, log.LATEST_EVENTS_SQL),
    (log.enrich_events, log.ENRICH_EVENTS_SQL),
    (log.shard_lag, log.SHARD_LAG_SQL),
    (log.latest_events_by_shard_heads, log.LATEST_EVENTS_BY_SHARD_HEADS_SQL),
    (archive.event_table_load, archive.EVENT_TABLE_LOAD_SQL),
    (archive.lake_top_artists, archive.LAKE_TOP_ARTISTS_SQL),
    (archive.sink_reconcile, archive.SINK_RECONCILE_SQL),
    (archive.read_event_lake, archive.READ_EVENT_LAKE_SQL),
    (stored_events.trending_now, stored_events.TRENDING_NOW_SQL),
    (stored_events.trending_now_24_hours, stored_events.TRENDING_NOW_24_HOURS_SQL),
    (archive.trending_from_event_table, stored_events.TRENDING_NOW_SQL),
    (stored_events.trending_labels, stored_events.TRENDING_LABELS_SQL),
    (stored_events.trending_history, stored_events.TRENDING_HISTORY_SQL),
    (stored_events.effective_times, stored_events.EFFECTIVE_TIMES_SQL),
    (stored_events.events_in_window, stored_events.EVENTS_IN_WINDOW_SQL),
    (stored_events.clean_event_fields, stored_events.CLEAN_EVENT_FIELDS_SQL),
    (stored_events.track_playcounts, stored_events.TRACK_PLAYCOUNTS_SQL),
    (stored_events.artist_playcounts, stored_events.ARTIST_PLAYCOUNTS_SQL),
    (telemetry.latency_summary, telemetry.LATENCY_SUMMARY_SQL),
    (telemetry.telemetry_series, telemetry.TELEMETRY_SERIES_SQL),
    (telemetry.recent_telemetry, telemetry.RECENT_TELEMETRY_SQL),
    (telemetry.throughput_summary, telemetry.THROUGHPUT_SUMMARY_SQL),
    (telemetry.kpis, telemetry.KPIS_SQL),
    (serving.top_artists_with_fallback, serving.TOP_ARTISTS_WITH_FALLBACK_SQL),
    (serving.serving_artist_merge, serving.SERVING_ARTIST_MERGE_SQL),
    (serving.event_feed, serving.EVENT_FEED_SQL),
    (serving.redelivered_items, serving.REDELIVERED_ITEMS_SQL),
    (streams.trending_windows_stream, streams.TRENDING_WINDOWS_STREAM_SQL),
    (streams.telemetry_stream, streams.TELEMETRY_STREAM_SQL),
    (listens.listens_per_day, listens.LISTENS_PER_DAY_SQL),
    (serving.event_type_breakdown, serving.EVENT_TYPE_BREAKDOWN_SQL),
    (telemetry.artist_latency, telemetry.ARTIST_LATENCY_SQL),
    (telemetry.event_type_trends, telemetry.EVENT_TYPE_TRENDS_SQL),
    (history.listening_sessions, history.LISTENING_SESSIONS_SQL),
    (history.weekly_song_chart, history.WEEKLY_SONG_CHART_SQL),
    (history.clean_listens, history.CLEAN_LISTENS_SQL),
    (history.song_chart_history, history.SONG_CHART_HISTORY_SQL),
    (history.daily_song_gains, history.DAILY_SONG_GAINS_SQL),
    (history.listener_recap, history.LISTENER_RECAP_SQL),
    (log.undelivered_records, log.UNDELIVERED_RECORDS_SQL),
    (history.chart_rank_at_play, history.CHART_RANK_AT_PLAY_SQL),
    (history.peak_listeners, history.PEAK_LISTENERS_SQL),
    (history.misspelled_artists, history.MISSPELLED_ARTISTS_SQL),
    (telemetry.telemetry_outliers, telemetry.TELEMETRY_OUTLIERS_SQL),
    (similarity.similar_artists, similarity.SIMILAR_ARTISTS_SQL),
    (streams.chart_moves_stream, streams.CHART_MOVES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    assert_same(job(spark, folder).collect(), duck_rows(folder, sql))
