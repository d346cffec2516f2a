"""Structured Streaming jobs: continuous publishing and incremental matrix builds."""
