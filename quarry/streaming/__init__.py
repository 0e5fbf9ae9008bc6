"""Structured Streaming jobs: growing log files, line feeds, running word
counts, event-time request rates, per-client state and the table sync."""
