"""Replay-safe writers: keyed tables (Parquet or JDBC), the tick lake and the tick topic."""
