"""Incremental landing of fetched match responses on Structured Streaming."""
