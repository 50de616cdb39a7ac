"""Structured Streaming versions of the jobs: the feed read as a stream of files."""
