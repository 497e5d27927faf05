"""Structured Streaming jobs: continuous log normalization and live-feed metrics."""
