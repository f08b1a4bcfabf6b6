"""Structured Streaming ingest: ticks, bars and lake from one record stream."""
