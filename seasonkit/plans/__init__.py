"""Domain jobs: dataset extraction, work lists, discovery and feature tables."""
