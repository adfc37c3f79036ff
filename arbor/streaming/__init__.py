"""Structured Streaming jobs: running counts, late-record-aware daily
counts and model scoring over tables read as streams."""
