"""Structured Streaming versions of the landing-file jobs (file sources, checkpoints)."""
