"""Structured Streaming jobs: restartable from their checkpoint without loss or duplication."""
