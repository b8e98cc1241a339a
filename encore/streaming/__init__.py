"""Structured Streaming jobs: ingest, producer, windowed trending,
telemetry and view refresh. Each runs continuously with a processing-time
trigger, or once over what is available for backfills and tests."""
