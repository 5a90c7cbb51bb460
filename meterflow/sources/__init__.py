"""Scans, the ingest job and report sinks."""
