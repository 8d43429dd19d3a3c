"""Structured Streaming jobs that keep the facts and daily counts current."""
