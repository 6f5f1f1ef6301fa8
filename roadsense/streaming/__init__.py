"""Structured Streaming versions of the detectors and the file ingest."""
