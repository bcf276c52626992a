"""Structured Streaming jobs: telemetry aggregates, trace pairing, the event log and the
incremental interaction fact table."""
