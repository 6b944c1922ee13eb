"""Structured Streaming jobs: ingest, dispatch, trainers and evaluators."""
