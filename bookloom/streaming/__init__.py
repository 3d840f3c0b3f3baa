"""Structured Streaming versions of the tracker, stitching and book processing jobs."""
