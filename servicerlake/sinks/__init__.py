"""Replay-safe writers for dated Parquet tables."""
