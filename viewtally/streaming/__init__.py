"""Structured Streaming jobs: continuous ingest of landing log files and live engagement results."""
