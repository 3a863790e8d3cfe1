"""Incremental versions of several trip questions with Structured Streaming."""
