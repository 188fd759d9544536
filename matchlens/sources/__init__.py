"""Readers and writers: Parquet tables, service payloads, flat text layouts, baselines, rosters."""
