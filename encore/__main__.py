"""Command line: run one job over a folder of tables.

    python -m encore trending_now /data/tables
    python -m encore batch_leaderboards /data/tables --save /data/out/boards
    python -m encore trending_now /data/tables --window "2 hours" --as-of 2026-10-25T12:00:00Z --top 10
    python -m encore sql_over_sinks /data/tables --query "SELECT count(*) FROM music_events"
    python -m encore --list
"""

from __future__ import annotations

import argparse
import inspect

from encore.plans import archive, charts, history, listens, log, serving, similarity, stored_events, streams, telemetry
from encore.session import build_session

JOBS = {
    "read_listens": listens.read_listens, "top_artists": listens.top_artists,
    "top_tracks": listens.top_tracks, "top_albums": listens.top_albums,
    "batch_leaderboards": listens.batch_leaderboards, "leaderboard_display": listens.leaderboard_display,
    "shared_titles": listens.shared_titles, "approx_top_artists": listens.approx_top_artists,
    "listens_per_day": listens.listens_per_day,
    "listening_sessions": history.listening_sessions, "weekly_song_chart": history.weekly_song_chart,
    "clean_listens": history.clean_listens, "song_chart_history": history.song_chart_history,
    "chart_rank_at_play": history.chart_rank_at_play, "peak_listeners": history.peak_listeners,
    "active_listeners": history.active_listeners, "misspelled_artists": history.misspelled_artists,
    "daily_song_gains": history.daily_song_gains, "listener_recap": history.listener_recap,
    "similar_artists": similarity.similar_artists,
    "artist_recommendations": similarity.artist_recommendations,
    "recommendation_hits": similarity.recommendation_hits,
    "chart_entries": charts.chart_entries, "chart_events": charts.chart_events,
    "replay_log": log.replay_log, "decode_records": log.decode_records,
    "rejected_records": log.rejected_records, "enrich_events": log.enrich_events,
    "shard_heads": log.shard_heads, "latest_events": log.latest_events,
    "latest_events_by_shard_heads": log.latest_events_by_shard_heads,
    "undelivered_records": log.undelivered_records,
    "unnest_deliveries": log.unnest_deliveries, "ingest_report": log.ingest_report,
    "shard_lag": log.shard_lag, "shard_lag_percentiles": log.shard_lag_percentiles,
    "event_table_load": archive.event_table_load, "event_lake_archive": archive.event_lake_archive,
    "read_event_lake": archive.read_event_lake, "lake_top_artists": archive.lake_top_artists,
    "sink_reconcile": archive.sink_reconcile, "sql_over_sinks": archive.sql_over_sinks,
    "trending_from_event_table": archive.trending_from_event_table,
    "trending_now": stored_events.trending_now, "trending_labels": stored_events.trending_labels,
    "trending_now_24_hours": stored_events.trending_now_24_hours,
    "trending_history": stored_events.trending_history, "effective_times": stored_events.effective_times,
    "events_in_window": stored_events.events_in_window,
    "clean_event_fields": stored_events.clean_event_fields,
    "track_playcounts": stored_events.track_playcounts,
    "artist_playcounts": stored_events.artist_playcounts,
    "latency_summary": telemetry.latency_summary, "latency_percentiles": telemetry.latency_percentiles,
    "telemetry_series": telemetry.telemetry_series, "recent_telemetry": telemetry.recent_telemetry,
    "throughput_summary": telemetry.throughput_summary, "kpis": telemetry.kpis,
    "approx_kpis": telemetry.approx_kpis, "artist_latency": telemetry.artist_latency,
    "telemetry_outliers": telemetry.telemetry_outliers,
    "event_type_trends": telemetry.event_type_trends,
    "artist_latency_percentiles": telemetry.artist_latency_percentiles,
    "dashboard_snapshot": serving.dashboard_snapshot,
    "top_artists_with_fallback": serving.top_artists_with_fallback,
    "serving_artist_merge": serving.serving_artist_merge, "event_feed": serving.event_feed,
    "redelivered_items": serving.redelivered_items, "event_type_breakdown": serving.event_type_breakdown,
    "log_ingest": streams.log_ingest, "stream_ingest": streams.stream_ingest,
    "chart_poll_publish": streams.chart_poll_publish, "chart_moves_stream": streams.chart_moves_stream,
    "busiest_songs_stream": streams.busiest_songs_stream,
    "trending_windows_stream": streams.trending_windows_stream,
    "telemetry_stream": streams.telemetry_stream, "refresh_views": streams.refresh_views,
}

# Command-line options and the job parameters that they set.
OPTIONS = {
    "query": ("query", str, "SQL over music_events and lake_events"),
    "since": ("since", str, "read the log from this instant"),
    "as-of": ("as_of", str, "instant at which the window ends"),
    "window": ("window", str, "length of the window, such as '15 minutes'"),
    "top": ("k", int, "rows of the ranking"),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--save", help="write the answer as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    for option, (name, kind, meaning) in OPTIONS.items():
        parser.add_argument(f"--{option}", dest=name, type=kind, help=f"{meaning}, for jobs that take it")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    given = {name: value for name, *_ in OPTIONS.values() if (value := getattr(args, name)) is not None}
    if unknown := [o for o, (name, *_) in OPTIONS.items() if name in given and name not in inspect.signature(JOBS[args.job]).parameters]:
        parser.error(f"{args.job} takes no --{unknown[0]}")
    spark = build_session()
    answer = JOBS[args.job](spark, args.folder, **given)
    if args.save:
        answer.write.mode("overwrite").parquet(args.save)
    else:
        answer.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
