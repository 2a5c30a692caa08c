"""Structured Streaming versions of the season, feed and feature jobs."""
