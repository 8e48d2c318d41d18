"""Structured Streaming jobs: metric streams, debug stream, segment stream, replay."""
