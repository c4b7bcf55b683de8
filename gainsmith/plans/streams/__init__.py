"""Streaming jobs backfilled from stored tables."""
