"""Structured Streaming jobs over append-only event tables, restartable from their checkpoints."""
