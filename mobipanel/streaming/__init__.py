"""Incremental (Structured Streaming) versions of cleaning, joining and averaging."""
