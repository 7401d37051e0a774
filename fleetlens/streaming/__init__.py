"""Structured Streaming jobs: polling watches and continuous ingest, restartable from checkpoints."""
