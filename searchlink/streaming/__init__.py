"""Structured Streaming jobs: request streams, revision streams and petition streams."""
