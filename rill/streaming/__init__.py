"""Structured Streaming versions of the jobs, with checkpoints and restart."""
