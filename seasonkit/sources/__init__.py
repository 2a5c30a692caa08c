"""Readers and writers: page archive, feed responses, tables and CSV datasets."""
