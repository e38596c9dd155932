"""Structured Streaming scoring with a restartable checkpoint."""
