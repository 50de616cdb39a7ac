"""Readers for the change feed and the snapshot tables."""

from changeviews.sources.feed import allow_list, read_feed, read_table

__all__ = ["allow_list", "read_feed", "read_table"]
